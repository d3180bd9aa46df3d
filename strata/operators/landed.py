"""Measures over landed HTTP responses: code volume and model feature use.

Responses land as JSON text.  Bodies are parsed with explicit schemas; a body
that is not valid JSON of the expected shape parses to null and is skipped.
Repeated fetches of one resource are collapsed by key before anything is
counted, so they change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.jsontext import whole_json

_COMMITS = "array<struct<id string, author_name string>>"
_DETAIL = "struct<id string, stats struct<additions bigint, deletions bigint, total bigint>>"
_PROJECTS = "array<struct<id bigint, name string>>"
_MODEL = "struct<model string, feature_names array<string>, trees array<struct<nodes array<struct<feature string>>>>>"


def _source(landed: DataFrame, name: str) -> DataFrame:
    return landed.where(F.col("source") == name)


def _project_id():
    return F.regexp_extract("request", r"/projects/([0-9]+)", 1).try_cast("bigint")


def commit_volume(landed: DataFrame) -> DataFrame:
    """Per project and author: distinct commits and their summed additions, deletions and totals."""
    listed = (
        _source(landed, "commits")
        .select(_project_id().alias("project_id"), F.explode(whole_json("body", _COMMITS)).alias("c"))
        .select("project_id", F.col("c.id").alias("commit_id"), F.col("c.author_name").alias("author_name"))
        .where(F.col("project_id").isNotNull() & F.col("commit_id").isNotNull())
        .groupBy("project_id", "commit_id")
        .agg(F.min("author_name").alias("author_name"))
    )
    details = (
        _source(landed, "commit_detail")
        .select(_project_id().alias("project_id"), whole_json("body", _DETAIL).alias("d"))
        .where(F.col("d").isNotNull() & F.col("d.id").isNotNull())
        .groupBy("project_id", F.col("d.id").alias("commit_id"))
        .agg(F.max("d.stats").alias("stats"))
    )
    names = (
        _source(landed, "projects")
        .select(F.explode(whole_json("body", _PROJECTS)).alias("p"))
        .groupBy(F.col("p.id").alias("project_id"))
        .agg(F.min("p.name").alias("project_name"))
    )
    per_commit = listed.join(details, ["project_id", "commit_id"], "left")
    volume = per_commit.groupBy("project_id", "author_name").agg(
        F.count(F.lit(1)).alias("commits"),
        F.coalesce(F.sum("stats.additions"), F.lit(0)).cast("bigint").alias("additions"),
        F.coalesce(F.sum("stats.deletions"), F.lit(0)).cast("bigint").alias("deletions"),
        F.coalesce(F.sum("stats.total"), F.lit(0)).cast("bigint").alias("total"),
    )
    return volume.join(names, "project_id", "left").select(
        "project_id", "project_name", "author_name", "commits", "additions", "deletions", "total"
    )


def feature_split_counts(landed: DataFrame) -> DataFrame:
    """Per model and listed feature, how many tree nodes split on it (0 when unused)."""
    models = (
        _source(landed, "model_dump")
        .select("fetched_at", whole_json("body", _MODEL).alias("m"))
        .where(F.col("m").isNotNull() & F.col("m.model").isNotNull())
    )
    # a model fetched more than once counts once: keep its latest fetch
    latest = models.groupBy(F.col("m.model").alias("model")).agg(F.max_by("m", "fetched_at").alias("m"))
    names = latest.select("model", F.explode_outer("m.feature_names").alias("feature")).where(
        F.col("feature").isNotNull()
    ).distinct()
    used = (
        latest.select("model", F.explode("m.trees").alias("t"))
        .select("model", F.explode("t.nodes").alias("n"))
        .where(F.col("n.feature").isNotNull())
        .groupBy("model", F.col("n.feature").alias("feature"))
        .agg(F.count(F.lit(1)).alias("splits"))
    )
    return names.join(used, ["model", "feature"], "left").select(
        "model", "feature", F.coalesce("splits", F.lit(0)).cast("bigint").alias("splits")
    )


def top_features(counts: DataFrame, k: int = 64) -> DataFrame:
    """Per model, the ``k`` features with most splits (ties by name), ranked 1, 2, 3..."""
    w = Window.partitionBy("model").orderBy(F.col("splits").desc(), F.col("feature").asc())
    ranked = counts.select("model", F.row_number().over(w).alias("rank"), "feature", "splits")
    return ranked.where(F.col("rank") <= k)
