"""Word jobs: counting, lookups against the word table, and copying it to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import words
from strata.plans.workspace import fresh_dir
from strata.sources import topics
from strata.sources.files import read_text_lines
from strata.sources.catalog import table_create
from strata.sources.tables import read_table


def count_text_files(spark: SparkSession, path: str):
    """Word counts of the text files at ``path`` and the observation holding the dropped-token total."""
    return words.word_count(read_text_lines(spark, path))


def word_count_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Count the words of the text files at ``path`` into ``table``, reporting the dropped tokens with it.

    The totals gathered in the same pass are stored as properties of the table
    written: ``dropped_count`` (punctuation dropped) and ``split_count`` (all
    pieces split from the lines).  Spark redacts property values whose names
    mention tokens, hence these names.
    """
    counts, seen = count_text_files(spark, path)
    table_create(counts, table)
    totals = seen.get
    spark.sql(
        f"ALTER TABLE {table} SET TBLPROPERTIES ("
        f"'dropped_count' = '{int(totals['dropped'])}', 'split_count' = '{int(totals['tokens'])}')"
    )
    return spark.table(table)


def request_lookup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each lookup request with the stored count of its word, marking malformed requests."""
    requests = read_table(spark, data_dir, "topic_log").where(F.col("topic") == "lookup_requests")
    out = words.lookup_requests(requests.select("partition", "offset", "value"), read_table(spark, data_dir, "word_stock"))
    return out.select("partition", "offset", "value", "result")


def word_table_to_topic(spark: SparkSession, data_dir: str, topic: str = "word_counts") -> DataFrame:
    """Copy the word table into a topic as ``word|cnt`` messages, once, and read the messages back."""
    target = fresh_dir(spark, "topics")
    topics.write_messages(words.encode_delimited(read_table(spark, data_dir, "word_stock")), topic, target)
    return topics.read_messages(spark, target, topic).select("value")


REQUEST_LOOKUP_ENRICH_SQL = """
WITH r AS (
  SELECT "partition", "offset", value,
         string_split(regexp_replace(regexp_replace(value, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), ',+$', ''), ',') AS f
  FROM topic_log WHERE topic = 'lookup_requests'
)
SELECT r."partition", r."offset", r.value,
       CASE WHEN r.value IS NOT NULL AND len(r.f) = 2 THEN CAST(w.cnt AS VARCHAR) ELSE '错误' END AS result
FROM r LEFT JOIN word_stock w ON r.value IS NOT NULL AND len(r.f) = 2 AND w.word = r.f[2]
"""

WORD_TABLE_TO_TOPIC_SQL = """
SELECT coalesce(word, 'null') || '|' || coalesce(CAST(cnt AS VARCHAR), '0') AS value FROM word_stock
"""
