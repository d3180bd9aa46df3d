"""JSON text clean-up.

``repair_json_quotes`` is a fold of eight literal replacements that turns
Python-style single-quoted dictionary text toward JSON; it runs on the JVM.
``recase_keys`` has to walk schemaless documents, so it is a vectorised
(Arrow-batched) pandas UDF around a small per-document helper that keeps
strings and numbers exactly as written.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.tasks import ship_with_tasks

# The eight replacements, applied in this order, each to the previous result.
QUOTE_REPAIRS: list[tuple[str, str]] = [
    ("{'", '{"'),
    ("'}", '"}'),
    ("': '", '": "'),
    ("', '", '", "'),
    (": '", ': "'),
    (", '", ', "'),
    ("', ", '", '),
    ("': ", '": '),
]


def whole_json(text: str, schema: str) -> Column:
    """Column ``text`` parsed as one JSON value of the given type; null if anything follows that value.

    The reader stops after the first complete value.  Inside an object of our own, the text has to end where
    its value does for the field after it to be found.
    """
    read = F.from_json(F.concat(F.lit('{"v":'), F.col(text), F.lit(',"_end":"1"}')), f"struct<v {schema}, _end string>", {"allowSingleQuotes": "false"})
    return F.when(read.getField("_end") == "1", read.getField("v"))


def repair_json_quotes(c: Column) -> Column:
    """Apply the eight quote replacements in order; quotes beside brackets are left alone."""
    out = c
    for old, new in QUOTE_REPAIRS:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


_STRING = re.compile(r'"(?:[^"\\]|\\.)*"', re.DOTALL)


class _Object(list):
    """A JSON object as its (key, value) pairs, duplicates and order kept."""


def _dump(value) -> str:
    """Compact JSON; texts in ``value`` are numbers, or strings with their quotes, as written in the input."""
    if isinstance(value, str):
        return value
    if isinstance(value, (dict, _Object)):
        items = value.items() if isinstance(value, dict) else value
        return "{" + ",".join(k + ":" + _dump(v) for k, v in items) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_dump, value)) + "]"
    return json.dumps(value)


def _recased_key(written: str, lower: bool) -> str:
    key = json.loads(written)
    key = key.lower() if lower else key.upper()
    # half of a surrogate pair has no UTF-8 form, so it stays an escape
    return json.dumps(key, ensure_ascii=any("\ud800" <= c <= "\udfff" for c in key))


def _recase(obj: _Object, lower: bool) -> dict:
    """Re-key an object and the objects nested directly in it; arrays are kept as they are."""
    out: dict = {}
    for k, v in obj:
        # assigning an existing key keeps its first place and takes the later value
        out[_recased_key(k, lower)] = _recase(v, lower) if isinstance(v, _Object) else v
    return out


def recase_document(text: str | None, lower: bool = True) -> str | None:
    """Re-case the keys of one JSON object text, as compact JSON; other input gives null.

    Strings and numbers stay as written, escapes included.
    """
    if text is None:
        return None
    try:
        json.loads(text, parse_int=str)
    except ValueError:
        return None
    # every string is wrapped into one that holds it as written
    wrapped = _STRING.sub(lambda m: json.dumps(m[0]), text)
    doc = json.loads(wrapped, object_pairs_hook=_Object, parse_float=str, parse_int=str)
    return _dump(_recase(doc, lower)) if isinstance(doc, _Object) else None


def recase_keys(c: Column, lower: bool = True) -> Column:
    """Lower- (or upper-) case the keys of JSON object text, not inside arrays."""

    @F.pandas_udf("string")
    def _recase_batch(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: recase_document(t, lower))

    return _recase_batch(c)


ship_with_tasks(__name__)
