"""Parsing and loading the JSON advertising request log.

The log lands as text, one JSON object per line.  Every field is parsed as
text first (Spark's JSON reader turns any JSON value into its text for a
string field), so the corrupt-record marker is set only by real syntax errors
and never by a field of an unexpected type; typed columns then come from
``try_cast``.  Parsing is a narrow map-side projection, so a day's log is read
once and never shuffled to be loaded.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import parse_compact_date

# The 15 device identifier fields, in priority order: raw forms, then md5, then sha1.
ID_BASES = ["imei", "mac", "idfa", "openudid", "androidid"]
IDENTIFIERS = ID_BASES + [f"{b}md5" for b in ID_BASES] + [f"{b}sha1" for b in ID_BASES]

# Record fields of a loaded request, in table order, with their types.
RECORD_FIELDS: list[tuple[str, str]] = [
    ("session_id", "string"),
    ("req_time", "string"),
    ("app_id", "string"),
    ("app_name", "string"),
    ("ip", "string"),
    ("longitude", "double"),
    ("latitude", "double"),
    ("province", "string"),
    ("city", "string"),
    ("client", "int"),
    ("network_name", "string"),
    ("carrier", "string"),
    ("channel_id", "string"),
    ("slot_type", "int"),
    ("request_mode", "int"),
    ("process_node", "int"),
    ("is_effective", "int"),
    ("is_billing", "int"),
    ("is_bid", "int"),
    ("is_win", "int"),
    ("ad_order_id", "bigint"),
    ("win_price", "double"),
    ("payment", "double"),
    ("sex", "int"),
    ("age", "int"),
    ("keywords", "string"),
    *[(name, "string") for name in IDENTIFIERS],
    ("ext", "string"),
]

LOADED_COLUMNS = ["file_day"] + [name for name, _ in RECORD_FIELDS]

_TEXT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name, _ in RECORD_FIELDS]
)
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
}
REQ_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse(raw: DataFrame, fields: Iterable[str] | None = None) -> DataFrame:
    """Raw ``(file_day, line)`` rows to typed records plus a ``malformed`` flag.

    A line is malformed unless it is exactly one JSON object: empty lines, the
    word ``null``, arrays and truncated objects are all malformed.  ``fields``
    limits the record fields produced (default: all); the reader still reads
    every line through, so malformed lines are found either way, but only the
    named fields are converted, which roughly halves the parse for narrow jobs.
    """
    wanted = set(fields) if fields is not None else None
    chosen = [(n, t) for n, t in RECORD_FIELDS if wanted is None or n in wanted]
    schema = T.StructType([T.StructField(n, T.StringType()) for n, _ in chosen] + [T.StructField("_end", T.StringType())])
    # The reader ignores whatever follows the first complete value.  Put into an array before an
    # element of our own, the line must be exactly one value for that element to come second.
    rec = F.from_json(F.concat(F.lit("["), F.col("line"), F.lit(',{"_end":"1"}]')), T.ArrayType(schema), _JSON_OPTIONS)
    # Both steps are one-row generators rather than projections.  Filters on parsed
    # fields then stay above them: pushed below a projection, every reference to a
    # field would re-run the JSON parse, and the optimizer would chase the filters
    # through one alias per field.
    parsed = raw.select("file_day", "line", F.inline(F.array(F.struct(rec.alias("_read")))))
    first, last = F.get("_read", F.lit(0)), F.get("_read", F.lit(1))
    ok = F.coalesce((F.size("_read") == 2) & first.isNotNull() & (last.getField("_end") == "1"), F.lit(False)) & looks_like_object(F.col("line"))
    typed = [
        (first.getField(name) if dtype == "string" else first.getField(name).try_cast(dtype)).alias(name)
        for name, dtype in chosen
    ]
    out = parsed.select("file_day", "line", F.inline(F.array(F.struct((~ok).alias("malformed"), *typed))))
    return out.select("file_day", "line", "malformed", *[name for name, _ in chosen])


def looks_like_object(text: Column) -> Column:
    """Text that, without surrounding JSON whitespace, starts with ``{`` and ends with ``}``.

    The JSON reader ignores anything after the first complete value, so this
    rejects trailing text; plain string tests keep it far cheaper than a regex.
    """
    core = F.btrim(text, F.lit(" \t\r\n"))
    return core.startswith("{") & core.endswith("}")


def has_identifier() -> Column:
    """At least one identifier field is present (an empty string counts)."""
    return F.greatest(*[F.col(c).isNotNull() for c in IDENTIFIERS])


def first_identifier() -> Column:
    """The first identifier that is non-null and non-empty, in priority order."""
    return F.coalesce(*[F.when(F.col(c) != "", F.col(c)) for c in IDENTIFIERS])


def loaded(raw: DataFrame, fields: Iterable[str] | None = None) -> DataFrame:
    """Requests kept by the daily load: well-formed lines with any identifier.

    ``fields`` limits the record fields returned (the identifiers are always read).
    """
    wanted = None if fields is None else set(fields) | set(IDENTIFIERS)
    p = parse(raw, wanted)
    return p.where(~F.col("malformed") & has_identifier()).select(
        *[c for c in LOADED_COLUMNS if wanted is None or c == "file_day" or c in wanted]
    )


def quarantined(raw: DataFrame) -> DataFrame:
    """Malformed lines, kept verbatim with their file day."""
    return parse(raw, ["session_id"]).where(F.col("malformed")).select("file_day", "line")


def valid_req_time(c: Column) -> Column:
    """``c`` is exactly ``yyyy-MM-dd HH:mm:ss`` text naming a real instant."""
    return c.rlike(REQ_TIME_PATTERN) & F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()


def quality_report(raw: DataFrame) -> DataFrame:
    """Per file day: lines, malformed, no identifier, repeated, bad and late request times.

    Identical lines parse identically, so every flag is a function of the line.
    Lines are keyed by their SHA-256 digest (32 bytes instead of the text) and
    counted once per distinct line; the per-day sums then weight each distinct
    line by its count.  Both aggregations combine map-side before shuffling.
    """
    p = parse(raw, ["req_time", *IDENTIFIERS])
    good = ~F.col("malformed")
    valid = valid_req_time(F.col("req_time"))
    flags = p.select(
        "file_day",
        F.unhex(F.sha2(F.col("line"), 256)).alias("digest"),
        F.col("malformed"),
        (good & ~has_identifier()).alias("no_identifier"),
        (good & ~F.coalesce(valid, F.lit(False))).alias("bad_reqtime"),
        (
            good
            & F.coalesce(valid, F.lit(False))
            & (F.try_to_date(F.substring("req_time", 1, 10), "yyyy-MM-dd") < parse_compact_date(F.col("file_day")))
        ).alias("late"),
    )
    per_line = flags.groupBy("file_day", "digest", "malformed", "no_identifier", "bad_reqtime", "late").agg(
        F.count(F.lit(1)).alias("n")
    )

    def weighted(flag: str) -> Column:
        return F.sum(F.when(F.col(flag), F.col("n")).otherwise(0)).cast("bigint").alias(flag)

    return per_line.groupBy("file_day").agg(
        F.sum("n").cast("bigint").alias("lines"),
        weighted("malformed"),
        weighted("no_identifier"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeated"),
        weighted("bad_reqtime"),
        weighted("late"),
    ).select("file_day", "lines", "malformed", "no_identifier", "repeated", "bad_reqtime", "late")


def reject_reason() -> Column:
    """Why a malformed line was quarantined: empty, null, not_object or invalid_json."""
    core = F.btrim(F.col("line"), F.lit(" \t\r\n"))
    return (
        F.when(core == "", "empty")
        .when(core == "null", "null")
        .when(F.get_json_object(F.col("line"), "$").isNotNull() & ~looks_like_object(F.col("line")), "not_object")
        .otherwise("invalid_json")
    )


def reject_reasons(raw: DataFrame) -> DataFrame:
    """Per file day and reason, how many lines were quarantined."""
    bad = parse(raw, ["session_id"]).where(F.col("malformed")).select("file_day", "line")
    return bad.groupBy("file_day", reject_reason().alias("reason")).agg(F.count(F.lit(1)).alias("lines"))
