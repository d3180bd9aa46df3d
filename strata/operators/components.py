"""Connected components of very large graphs by alternating star contractions.

Every step rewires links towards smaller nodes.  A *large star* links each
neighbour above a node to the node's smallest neighbour, a *small star* does
the same with the neighbours below it.  Alternating the two turns every
component into one star around its smallest member in a number of steps that
grows with the logarithm of the longest chain, and the link count never grows.
There is no limit on the steps: they end when all components are stars.

A star's centre may own a large share of all links.  Smallest neighbours are
found with map-side minimums and written out before they are joined back, so
that both join sides are plain shuffles and adaptive execution can split a
hot centre over many tasks.  Each step lives in the shared work folder, which
keeps lineage one step long; the tables of earlier steps are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans.workspace import WorkTables


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of ``links``; component = smallest node reachable.

    Columns ``a`` and ``b`` share one orderable type.  Links with a null end
    are ignored; a link from a node to itself makes that node a component.
    """
    tables = WorkTables(links.sparkSession, "components")
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    given = tables.save(ends.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "given")
    pairs = given.where("high <> low")
    step = 0
    while True:
        # neighbours of every node on either side: the smallest, and whether there are any above it
        sides = pairs.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            pairs.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        nearest = tables.save(
            sides.groupBy("node").agg(F.min("other").alias("least"), F.max("other").alias("most"), F.count("*").alias("degree")),
            f"nearest-{step}",
        )
        # all stars: nobody has neighbours on both sides, and every outer node has one link
        if not nearest.where("least < node AND (most > node OR degree > 1)").limit(1).count():
            break
        large = pairs.join(nearest.where("least < node"), F.col("low") == F.col("node"), "left").select(
            "high", F.coalesce("least", "low").alias("low")
        )
        large = tables.save(large.distinct(), f"large-{step}")
        smallest = tables.save(large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")), f"smallest-{step}")
        small = (
            large.join(smallest, F.col("high") == F.col("node"))
            .select(F.explode(F.array(F.struct("high", "least"), F.struct(F.col("low").alias("high"), "least"))).alias("p"))
            .select("p.high", F.col("p.least").alias("low"))
            .where("high <> low")
        )
        pairs = tables.save(small.distinct(), f"pairs-{step}")
        tables.drop(f"nearest-{step}", f"large-{step}", f"smallest-{step}", f"pairs-{step - 1}")
        step += 1
    centres = given.select(F.explode(F.array("high", "low")).alias("node")).distinct().join(
        pairs.select(F.col("high").alias("node")), "node", "left_anti"
    )
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        centres.select("node", F.col("node").alias("component"))
    )
