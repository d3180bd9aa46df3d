"""Dictionary text as programs print it, ``{'weather': 'rain', "tags": ['a', 'b'], 'open': True}``, taken apart.

The text is checked as a whole first, then its pairs are read from left to right, all with regular
expressions of Spark.  Quantifiers never give back what they took, so long texts need no deep stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING = r"""(?:'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+")"""
_SCALAR = rf"(?:{_STRING}|[+-]?[0-9]++|True|False|None)"
_LIST = rf"(?:\[\s*+(?:{_SCALAR}(?:\s*+,\s*+{_SCALAR})*+\s*+,?+\s*+)?+\])"
_VALUE = rf"(?:{_SCALAR}|{_LIST})"
_PAIR = rf"{_STRING}\s*+:\s*+{_VALUE}"
_WHOLE = rf"(?s)\A\s*+\{{\s*+(?:{_PAIR}(?:\s*+,\s*+{_PAIR})*+\s*+,?+\s*+)?+\}}\s*+\z"


def _all(text: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s){pattern}"), F.lit(group))


def _unquoted(value: Column) -> Column:
    return F.when(value.rlike("""^['"]"""), value.substr(F.lit(2), F.length(value) - 2)).otherwise(value)


def dictionary_pairs(text: Column) -> Column:
    """The distinct ``(attribute, value)`` pairs of a dictionary, one for each element of a flat list.

    Strings lose their quotes, all else stays as written.  Null for null or malformed text.
    """
    pairs = F.arrays_zip(
        _all(text, rf"({_STRING})\s*+:\s*+{_VALUE}", 1).alias("name"), _all(text, rf"{_STRING}\s*+:\s*+({_VALUE})", 1).alias("value")
    )

    def elements(pair: Column) -> Column:
        value = pair["value"]
        values = F.when(value.startswith("["), _all(value, _SCALAR)).otherwise(F.array(value))
        return F.transform(values, lambda v: F.struct(_unquoted(pair["name"]).alias("attribute"), _unquoted(v).alias("value")))

    return F.when(text.rlike(_WHOLE), F.array_distinct(F.flatten(F.transform(pairs, elements))))
