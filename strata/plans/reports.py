"""Listing and measurement jobs: group labels, ordered series, code volume, model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import landed, series
from strata.sources.tables import read_table


def distinct_group_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (family, qualifier) pairs of the cell log with underscore-joined labels."""
    return series.distinct_group_labels(read_table(spark, data_dir, "cell_log"), ["family", "qualifier"])


def ordered_group_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, its forecast rows numbered in slot order: the data behind per-store charts."""
    orders = read_table(spark, data_dir, "store_orders")
    return series.ordered_group_series(orders, ["store_id"], "slot", ["target_value", "pred"])


def commit_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits and changed lines per project and author from landed code-hosting pages."""
    return landed.commit_volume(read_table(spark, data_dir, "landed_json"))


def feature_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tree model and listed feature, the number of splits using it."""
    return landed.feature_split_counts(read_table(spark, data_dir, "landed_json"))


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the 64 most used features, ranked."""
    return landed.top_features(feature_split_counts(spark, data_dir))


DISTINCT_GROUP_LABELS_SQL = """
SELECT family, qualifier, replace(coalesce(family, '') || '_' || coalesce(qualifier, ''), '''', '') AS label
FROM (SELECT DISTINCT family, qualifier FROM cell_log)
"""

ORDERED_GROUP_SERIES_SQL = """
SELECT store_id,
       CAST(row_number() OVER (PARTITION BY store_id ORDER BY slot ASC NULLS LAST, target_value ASC NULLS LAST,
                                pred ASC NULLS LAST) AS INTEGER) AS pos,
       slot, target_value, pred
FROM store_orders
"""

COMMIT_VOLUME_SQL = """
WITH j AS (
  SELECT source, request, try(json(body)) AS b,
         TRY_CAST(regexp_extract(request, '/projects/([0-9]+)', 1) AS BIGINT) AS project_id
  FROM landed_json
), listed AS (
  SELECT project_id, c->>'id' AS commit_id, min(c->>'author_name') AS author_name
  FROM (SELECT project_id, unnest(from_json(b, '["json"]')) AS c FROM j WHERE source = 'commits' AND json_type(b) = 'ARRAY')
  WHERE project_id IS NOT NULL AND c->>'id' IS NOT NULL
  GROUP BY 1, 2
), details AS (
  SELECT project_id, b->>'id' AS commit_id,
         max(TRY_CAST(b->'stats'->>'additions' AS BIGINT)) AS additions,
         max(TRY_CAST(b->'stats'->>'deletions' AS BIGINT)) AS deletions,
         max(TRY_CAST(b->'stats'->>'total' AS BIGINT)) AS total
  FROM j WHERE source = 'commit_detail' AND json_type(b) = 'OBJECT' AND b->>'id' IS NOT NULL
  GROUP BY 1, 2
), names AS (
  SELECT TRY_CAST(p->>'id' AS BIGINT) AS project_id, min(p->>'name') AS project_name
  FROM (SELECT unnest(from_json(b, '["json"]')) AS p FROM j WHERE source = 'projects' AND json_type(b) = 'ARRAY')
  GROUP BY 1
)
SELECT l.project_id, n.project_name, l.author_name, count(*) AS commits,
       coalesce(sum(d.additions), 0) AS additions, coalesce(sum(d.deletions), 0) AS deletions,
       coalesce(sum(d.total), 0) AS total
FROM listed l LEFT JOIN details d USING (project_id, commit_id) LEFT JOIN names n USING (project_id)
GROUP BY l.project_id, n.project_name, l.author_name
"""

FEATURE_SPLIT_COUNTS_SQL = """
WITH m AS (
  SELECT fetched_at, try(json(body)) AS b FROM landed_json WHERE source = 'model_dump'
), valid AS (
  SELECT b->>'model' AS model, b, fetched_at FROM m
  WHERE b IS NOT NULL AND json_type(b) = 'OBJECT' AND b->>'model' IS NOT NULL
), latest AS (
  SELECT model, arg_max(b, fetched_at) AS b FROM valid GROUP BY model
), names AS (
  SELECT DISTINCT model, unnest(from_json(b->'feature_names', '["VARCHAR"]')) AS feature FROM latest
), trees AS (
  SELECT model, unnest(from_json(b->'trees', '["json"]')) AS t FROM latest
), nodes AS (
  SELECT model, unnest(from_json(t->'nodes', '["json"]')) AS n FROM trees
), used AS (
  SELECT model, n->>'feature' AS feature, count(*) AS splits FROM nodes WHERE n->>'feature' IS NOT NULL GROUP BY 1, 2
)
SELECT n.model, n.feature, coalesce(u.splits, 0) AS splits
FROM names n LEFT JOIN used u ON n.model = u.model AND n.feature = u.feature
WHERE n.feature IS NOT NULL
"""

TOP_FEATURES_SQL = f"""
WITH c AS ({FEATURE_SPLIT_COUNTS_SQL})
SELECT model, CAST(row_number() OVER (PARTITION BY model ORDER BY splits DESC, feature ASC) AS INTEGER) AS rank,
       feature, splits
FROM c QUALIFY rank <= 64
"""
