"""Shuffling a corpus into shards of equal row counts with a two-pass external shuffle.

The first pass scatters rows over buckets by a seeded hash of where each row
is stored, so copies of one row spread like any others and a bucket fits in
memory.  The second pass permutes every bucket by itself and writes it.  The
buckets one after the other are one random order of all rows; shards are equal
stretches of it, their row counts at most one apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.tasks import ship_with_tasks
from strata.llm.texts import unused
from strata.plans.workspace import fresh_dir
from strata.sources.tables import read_table

ship_with_tasks(__name__)

SHARDS, SEED = 40, 20260302
#: Text in a bucket, in bytes.
BUCKET_BYTES = 32 << 20


def stored_place(rows: DataFrame) -> Column:
    """Tells the rows of a stored table apart, repeated rows too, and stays the same whenever it is read."""
    place = rows.metadataColumn("_metadata")
    return F.struct(place.getField("file_name"), place.getField("row_index"))


def shuffle_into_shards(
    rows: DataFrame, text: str, place: Column, path: str, shards: int = SHARDS, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Write ``rows`` to ``path`` as shuffled shards and return them with ``shard`` and ``slot`` (0 on, per shard).

    ``place`` identifies a row wherever it is computed again.  Columns of ``rows`` named ``shard`` or
    ``slot`` are replaced.  Null and empty texts are rows like any others.  An empty table gives no rows.
    """
    spark = rows.sparkSession
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    total, size = rows.select(F.count("*"), F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()
    buckets = max(1, -(-size // bucket_bytes))
    in_bucket, in_order, placed_at = unused(rows, "_bucket", "_order", "_place")
    keys = [F.pmod(F.xxhash64(F.lit(seed), place), F.lit(buckets)).alias(in_bucket)]
    counts = rows.select(*keys).groupBy(in_bucket).count()
    firsts = counts.select(
        in_bucket, (F.sum("count").over(Window.orderBy(in_bucket)) - F.col("count")).alias("first")
    )
    scattered = rows.select(*(F.col(f"`{c}`") for c in kept), *keys, F.xxhash64(F.lit(seed + 1), place).alias(in_order))
    schema = T.StructType([*rows.select(*(F.col(f"`{c}`") for c in kept)).schema, T.StructField(placed_at, T.LongType())])

    def permute(key: tuple, bucket: pa.Table, first: pa.Table) -> pa.Table:
        stable = np.argsort(bucket.column(in_order).to_numpy(), kind="stable")
        # Generator.permutation is a Fisher-Yates shuffle
        order = stable[np.random.default_rng([seed, key[0].as_py()]).permutation(len(stable))]
        places = first.column("first")[0].as_py() + np.arange(len(order))
        return bucket.drop_columns([in_bucket, in_order]).take(pa.array(order)).append_column(placed_at, pa.array(places))

    placed = scattered.groupBy(in_bucket).cogroup(firsts.groupBy(in_bucket)).applyInArrow(permute, schema)
    shard = F.expr(f"(({placed_at} + 1) * {shards} - 1) div {max(total, 1)}")
    placed = placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.expr(f"{placed_at} - shard * {total} div {shards}"))
    placed.drop(placed_at).write.option("compression", "zstd").partitionBy("shard").parquet(path)
    written = T.StructType([*schema.fields[:-1], T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())])
    return spark.read.schema(written).parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shuffled shards: where each row went, its size and its text's checksum."""
    docs = read_table(spark, data_dir, "documents")
    written = shuffle_into_shards(docs, "text", stored_place(docs), fresh_dir(spark, "shards"))
    return written.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
