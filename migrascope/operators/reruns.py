"""What must run again: tools whose outputs are missing, older than their inputs, or made from such outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from migrascope.operators.stages import dependency_edges, with_tools
from migrascope.sources.tables import checkpoint_root


def upstream_tools(parsed_tools: DataFrame) -> DataFrame:
    """``(tool_id, upstream)``: every tool that a tool depends on, through any number of others.

    A tool on a dependency cycle is upstream of itself.  Each step doubles the length of the paths seen, over
    the few stage definitions alone.
    """
    checkpoint_root(parsed_tools.sparkSession)
    reached = dependency_edges(parsed_tools).withColumnRenamed("dep", "upstream").checkpoint()
    count = reached.count()
    while count:
        further = reached.select(F.col("tool_id").alias("upstream"), F.col("upstream").alias("beyond"))
        joined = reached.join(further, "upstream").select("tool_id", F.col("beyond").alias("upstream"))
        reached = reached.union(joined).distinct().checkpoint()
        before, count = count, reached.count()
        if count == before:
            break
    return reached.groupBy("tool_id").agg(F.collect_set("upstream").alias("upstream_tools"))


def tools_to_rerun(stores: DataFrame, parsed_tools: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``(hash, key_file, tool_id, missing, stale, upstream)`` of every tool that must run again in a store.

    ``catalogue`` holds ``(hash, name, stored_at)`` once for each stored file.  ``missing`` lists the outputs that
    are not stored.  ``stale``: some input was stored after some output; the original never counts as later.
    ``upstream``: a tool that it depends on must run.
    """
    def slots(column: str, output: bool) -> Column:
        named = lambda s: F.struct(F.replace(s, F.lit("%input%"), F.col("key_file")).alias("name"), F.lit(output).alias("output"))
        return F.transform(column, named)

    pairs = with_tools(stores, parsed_tools.select("tool_id", "inputs", "outputs"))
    files = pairs.select("hash", "key_file", "tool_id", F.inline(F.array_distinct(F.concat(slots("inputs", False), slots("outputs", True)))))
    files = files.where(F.col("output") | (F.col("name") != F.col("key_file")))
    found = files.join(catalogue.select("hash", "name", "stored_at", F.lit(True).alias("held")), ["hash", "name"], "left")
    own = found.groupBy("hash", "key_file", "tool_id").agg(
        F.sort_array(F.collect_set(F.when(F.col("output") & F.col("held").isNull(), F.col("name")))).alias("missing"),
        F.coalesce(F.max(F.when(~F.col("output"), F.col("stored_at"))) > F.min(F.when(F.col("output"), F.col("stored_at"))), F.lit(False)).alias("stale"),
    )
    # A store has one short entry for each definition, so all that begin a run again fit beside it.
    begins = own.where(F.col("stale") | (F.size("missing") > 0))
    per_store = begins.groupBy("hash", "key_file").agg(
        F.map_from_entries(F.collect_list(F.struct("tool_id", F.struct("missing", "stale")))).alias("own")
    )
    judged = with_tools(per_store, parsed_tools.select("tool_id").join(upstream_tools(parsed_tools), "tool_id", "left"))
    its = F.col("own")[F.col("tool_id")]
    upstream = F.coalesce(F.arrays_overlap(F.map_keys("own"), "upstream_tools"), F.lit(False))
    return judged.select(
        "hash", "key_file", "tool_id", F.coalesce(its["missing"], F.array().cast("array<string>")).alias("missing"),
        F.coalesce(its["stale"], F.lit(False)).alias("stale"), upstream.alias("upstream"),
    ).where(F.col("stale") | F.col("upstream") | (F.size("missing") > 0))
