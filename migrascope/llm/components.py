"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from migrascope.sources.tables import scratch_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); a component is named for its smallest node.

    Each round merges every node into its smallest neighbour and keeps the links between what remains, so
    the number of rounds grows with the logarithm of the longest chain.  Rounds are written to the shared
    checkpoint folder: a lost executor costs a part of one round.  Links with null ends are left out.
    """
    spark = links.sparkSession
    root = scratch_dir(spark, "components")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    both = links.where("a <> b").select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l"))
    links = saved(both.select("l.a", "l.b").distinct(), "links-0")
    labels, rounds = None, 0
    while labels is None or not links.isEmpty():
        rounds += 1
        parent = saved(links.groupBy("a").agg(F.least("a", F.min("b")).alias("parent")), f"parents-{rounds}")
        if labels is None:
            labels = parent.select(F.col("a").alias("node"), F.col("parent").alias("component"))
        else:
            merged = labels.join(parent, F.col("component") == F.col("a"), "left")
            labels = saved(merged.select("node", F.coalesce("parent", "component").alias("component")), f"labels-{rounds}")
        ends = links.join(parent, "a").select("b", F.col("parent").alias("a2"))
        ends = ends.join(parent, F.col("b") == F.col("a")).select(F.col("a2").alias("a"), F.col("parent").alias("b"))
        links = saved(ends.where("a <> b").distinct(), f"links-{rounds}")
    return labels
