"""Word counting and word lookups over lines of text.

Tokens are produced by ``explode`` on JVM-side splits, and counts combine
map-side before the shuffle on the word, so a very common word is summed in
every task before one reducer sees it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from strata.functions.text import is_blank, split_fields, whitespace_tokens, word_char_tokens
from strata.operators.joins import broadcast_if_small

# Standalone punctuation tokens that are not counted as words.
STOP_TOKENS = [",", ".", "!", "#", "$", "%"]
# Result of a lookup request that is not exactly two comma-separated fields ("error").
MALFORMED_MARK = "错误"


def drop_blank_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Lines that are not null and not made only of characters at or below U+0020."""
    return lines.where(~is_blank(F.col(column)))


def tokens(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row per whitespace token of every non-blank line (Java trim and ``\\s+`` split)."""
    kept = drop_blank_lines(lines, column)
    return kept.select(F.explode(whitespace_tokens(F.col(column))).alias("word")).where(F.col("word") != "")


def exclude_stop_tokens(toks: DataFrame, stop: list[str] = STOP_TOKENS) -> DataFrame:
    """Tokens other than the standalone punctuation ``stop`` tokens; attached punctuation stays."""
    return toks.where(~F.col("word").isin(stop))


def word_count(lines: DataFrame, column: str = "value") -> tuple[DataFrame, Observation]:
    """Count words after dropping standalone punctuation tokens.

    Returns the counts and an ``Observation`` that, once the counts have been
    computed, holds ``dropped`` (punctuation tokens removed) and ``tokens`` (all
    tokens), gathered in the same pass.
    """
    seen = Observation("word_count")
    toks = tokens(lines, column).observe(
        seen,
        F.count(F.when(F.col("word").isin(STOP_TOKENS), F.lit(1))).alias("dropped"),
        F.count(F.lit(1)).alias("tokens"),
    )
    counts = exclude_stop_tokens(toks).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return counts, seen


def word_char_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """Count maximal ASCII word-character runs (``[A-Za-z0-9_]+``) over all lines."""
    toks = lines.select(F.explode(word_char_tokens(F.col(column))).alias("word"))
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def lookup_requests(requests: DataFrame, table: DataFrame, key: str = "word", value: str = "cnt") -> DataFrame:
    """Enrich ``id,word`` request lines with the word's stored value as text.

    A request that is not exactly two fields (after Java-style trimming and
    dropping trailing empty fields) gets the malformed mark; an unknown word or
    a null stored value gives null.
    """
    fields = split_fields(F.col("value"))
    keyed = requests.withColumn("_fields", fields).withColumn(
        "_ok", F.col("value").isNotNull() & (F.size("_fields") == 2)
    ).withColumn("_word", F.when(F.col("_ok"), F.col("_fields")[1]))
    dim = broadcast_if_small(
        table.select(F.col(key).alias("_key"), F.col(value).cast("string").alias("_stored")).dropDuplicates(["_key"])
    )
    joined = keyed.join(dim, keyed["_word"] == dim["_key"], "left")
    result = F.when(F.col("_ok"), F.col("_stored")).otherwise(F.lit(MALFORMED_MARK))
    return joined.select(*requests.columns, result.alias("result"))


def encode_delimited(df: DataFrame, left: str = "word", right: str = "cnt", sep: str = "|") -> DataFrame:
    """``left|right`` text; a null left is written ``null`` and a null right ``0``."""
    return df.select(
        F.concat(
            F.coalesce(F.col(left), F.lit("null")), F.lit(sep), F.coalesce(F.col(right).cast("string"), F.lit("0"))
        ).alias("value")
    )
