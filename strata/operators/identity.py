"""Linking device identifiers into users: connected components at scale.

Identifiers seen on the same request are linked.  A request links its ids as
a star around its smallest id (never all pairs), which keeps the edge count
linear in the ids; star contraction then finds the components, however long
the chains of requests between two ids are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.components import connected_components


def _key(c):
    """Labels are UTF-8 bytes, so comparisons are binary order whatever the collation."""
    return F.encode(c, "UTF-8")


def star_edges(requests: DataFrame, id_columns: list[str]) -> DataFrame:
    """``(node, hub)`` pairs: every non-empty id of a request linked to the request's smallest id."""
    ids = F.filter(
        F.array(*[F.col(c) for c in id_columns]), lambda v: v.isNotNull() & (v != "")
    )
    per_request = requests.select(F.array_distinct(ids).alias("_ids")).where(F.size("_ids") > 0)
    # Spark compares strings by their UTF-8 bytes, so array_min is the binary-order minimum.
    return per_request.select(F.array_min("_ids").alias("hub"), F.explode("_ids").alias("node"))


def linked_identifiers(edges: DataFrame) -> DataFrame:
    """``(id_value, component)`` with component = smallest id (binary UTF-8 order) of its component.

    ``edges`` has columns ``node`` and ``hub``; an id alone on its requests is its own component.
    """
    keyed = edges.select(_key(F.col("node")).alias("node"), _key(F.col("hub")).alias("hub"))
    return connected_components(keyed, "node", "hub").select(
        F.decode("node", "UTF-8").alias("id_value"), F.decode("component", "UTF-8").alias("component")
    )


def with_new_links(known: DataFrame, edges: DataFrame) -> DataFrame:
    """``known (id_value, component)`` after the links of new ``edges``, as :func:`linked_identifiers` finds them over all edges.

    The new links are taken between components instead of identifiers, so the work follows the new edges and
    the components that they touch, not the whole history.
    """
    label = known.select(F.col("id_value").alias("_id"), "component")
    ends = edges.join(label, F.col("node") == F.col("_id"), "left").select("hub", F.coalesce("component", "node").alias("from"))
    ends = ends.join(label, F.col("hub") == F.col("_id"), "left").select(F.col("from").alias("node"), F.coalesce("component", "hub").alias("hub"))
    merged = linked_identifiers(ends.distinct()).select(F.col("id_value").alias("_old"), F.col("component").alias("_new"))
    fresh = edges.select(F.col("node").alias("id_value")).distinct().join(known, "id_value", "left_anti")
    everyone = known.select("id_value", "component").unionByName(fresh.withColumn("component", F.col("id_value")))
    return everyone.join(merged, F.col("component") == F.col("_old"), "left").select("id_value", F.coalesce("_new", "component").alias("component"))


def person_tags(tags: DataFrame, persons: DataFrame) -> DataFrame:
    """``(person_id, tag, weight)``: the tags of all identifiers of a person added up; unlinked ones are persons of their own."""
    owned = tags.join(persons, tags["user_id"] == persons["id_value"], "left")
    return owned.groupBy(F.coalesce("component", "user_id").alias("person_id"), "tag").agg(F.sum("weight").alias("weight"))
