"""Failures passed along a graph of stages, where a stage may need several others."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, functions as F

#: What each stage of the migration chain needs.
STAGE_NEEDS = {
    "migrate": [],
    "extract_original": [],
    "extract_derived": ["migrate"],
    "compare_features": ["extract_original", "extract_derived"],
    "validate": ["migrate"],
    "report": ["migrate", "extract_original", "extract_derived", "compare_features", "validate"],
}


def upstream(needs: Mapping[str, Sequence[str]]) -> dict[str, set[str]]:
    """All stages that each stage needs, directly or through others; ``ValueError`` names the stages of a cycle."""
    above = {stage: set(needs.get(stage, ())) for stage in {*needs, *(n for given in needs.values() for n in given)}}
    grown = True
    while grown:
        wider = {stage: known.union(*(above[n] for n in known)) for stage, known in above.items()}
        grown, above = wider != above, wider
    if cycle := sorted(stage for stage, known in above.items() if stage in known):
        raise ValueError(f"stages need each other: {', '.join(cycle)}")
    return above


def failure_causes(queues: DataFrame, latest: DataFrame, needs: Mapping[str, Sequence[str]] = STAGE_NEEDS) -> DataFrame:
    """``(queue, stage, own, ok, causes)`` for every queue and stage of the graph.

    ``latest`` holds the newest flag per queue and stage.  ``causes`` are the failed stages among a stage and all it
    needs that no earlier failure explains.  A queue's flags are packed into one row, at most one for each stage of
    the graph, so no join runs along the graph.
    """
    above = upstream(needs)
    names = lambda stages: F.array(*map(F.lit, sorted(stages))).cast("array<string>")
    flags = latest.where(F.col("stage").isin(*above)).groupBy("queue").agg(
        F.map_from_entries(F.collect_list(F.struct("stage", "flag"))).alias("flags")
    )
    packed = queues.select("queue").distinct().join(flags, "queue", "left")
    failed = F.map_keys(F.map_filter(F.coalesce("flags", F.create_map().cast("map<string,boolean>")), lambda _, flag: ~flag))
    packed = packed.withColumn("failed", failed)
    graph = F.array(*(F.struct(F.lit(stage).alias("stage"), names(known).alias("above")) for stage, known in sorted(above.items())))
    first = F.transform(F.filter(graph, lambda g: F.array_contains("failed", g["stage"]) & ~F.arrays_overlap(g["above"], "failed")), lambda g: g["stage"])
    rows = packed.withColumn("first", first).select("queue", "flags", "first", F.inline(graph))
    causes = F.array_sort(F.array_intersect("first", F.concat("above", F.array("stage"))))
    return rows.select("queue", "stage", F.col("flags")[F.col("stage")].alias("own"), causes.alias("causes")).select(
        "queue", "stage", "own", F.when(F.size("causes") > 0, False).otherwise(F.col("own")).alias("ok"), "causes"
    )
