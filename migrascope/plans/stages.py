"""Jobs over stage definitions and the stores they run on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from migrascope.operators import catalog, manifest, reruns, stages
from migrascope.sources import load, scratch_dir
from migrascope.sources.tables import write_by_hash_prefix


def parsed_tools(spark: SparkSession, base: str) -> DataFrame:
    """Parsed stage definitions, cached: the table is small and is read by every size check and join."""
    return stages.parse_tools(load(spark, base, "tool_defs")).cache()


def stores(spark: SparkSession, base: str) -> DataFrame:
    """Distinct ``(hash, key_file)`` stores of the catalogue."""
    return load(spark, base, "artifacts").select("hash", "key_file").distinct()


def tool_parse(spark: SparkSession, base: str) -> DataFrame:
    """Stage definitions as ordered input and output slots, redirect flag, environment and command."""
    return parsed_tools(spark, base).select("tool_id", "inputs", "outputs", "redirect", "env", "command")


def command_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Program arguments of every stage command, split on single spaces."""
    t = parsed_tools(spark, base).where(F.col("command").isNotNull())
    tokens = stages.command_tokens(F.col("command"))
    return t.select("tool_id", tokens.alias("tokens"), F.try_element_at(tokens, F.lit(1)).alias("program"))


def env_parse(spark: SparkSession, base: str) -> DataFrame:
    """Name and value of every non-empty ``K=V`` environment setting."""
    t = parsed_tools(spark, base).where(F.col("env").isNotNull() & (F.col("env") != ""))
    name, value = stages.env_pair(F.col("env"))
    return t.select("tool_id", name.alias("name"), value.alias("value"))


def template_expand(spark: SparkSession, base: str) -> DataFrame:
    """Every definition expanded for every distinct key file."""
    keys = load(spark, base, "artifacts").select("key_file").distinct()
    pairs = stages.with_tools(keys, parsed_tools(spark, base))
    ins, outs, cmd = stages.expand(F.col("key_file"), F.col("inputs"), F.col("outputs"), F.col("command"))
    return pairs.select("key_file", "tool_id", ins.alias("inputs"), outs.alias("outputs"), cmd.alias("command"))


def stage_levels(spark: SparkSession, base: str) -> DataFrame:
    """Dependency level of every definition (null on a cycle) and the tools it depends on."""
    return stages.levels(parsed_tools(spark, base))


def stage_missing_inputs(spark: SparkSession, base: str) -> DataFrame:
    """Declared inputs of every tool that a store does not hold."""
    art = load(spark, base, "artifacts").select("hash", "key_file", "name")
    return stages.missing_inputs(art.select("hash", "key_file").distinct(), parsed_tools(spark, base), art)


def stage_ready(spark: SparkSession, base: str) -> DataFrame:
    """Per store and tool: how many inputs are missing and whether the stage may run."""
    art = load(spark, base, "artifacts").select("hash", "key_file", "name")
    st = art.select("hash", "key_file").distinct()
    tools = parsed_tools(spark, base)
    return stages.readiness(st, tools, stages.missing_inputs(st, tools, art))


def store_dirs(spark: SparkSession, base: str) -> DataFrame:
    """``(hash, key_file, store_dir)``: the folder of every store, taken from its catalogued paths."""
    art = load(spark, base, "artifacts")
    folder = F.expr("left(path, length(path) - length(name))")
    return art.groupBy("hash", "key_file").agg(F.min(folder).alias("store_dir"))


def rerun_plan(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Which tools must run once more in which store, because outputs are missing or out of date.

    Also writes the originals to run each tool on as text, one folder per tool (``lists/tool_id=<n>``), in the form
    of result lines with their hash, so that they can be read as file lists.
    """
    tools = parsed_tools(spark, base)
    known = stages.levels(tools).select("tool_id", "level")
    stored = catalog.current(load(spark, base, "artifacts"))
    target = out_dir or scratch_dir(spark, "rerun_plan")
    found = reruns.tools_to_rerun(stores(spark, base), tools, stored).join(known, "tool_id")
    found.select("hash", "key_file", "tool_id", "level", "missing", "stale", "upstream").write.mode("overwrite").parquet(f"{target}/plan")
    plan = spark.read.parquet(f"{target}/plan")
    original = F.concat("store_dir", "key_file")
    files, flag = manifest.emit_columns(F.array(original), F.lit(True), F.col("hash"))
    listed = plan.join(store_dirs(spark, base), ["hash", "key_file"]).select("tool_id", F.concat(files, F.lit("\t"), flag).alias("line"))
    listed.write.mode("overwrite").partitionBy("tool_id").text(f"{target}/lists")
    return plan


def ready_stages(spark: SparkSession, base: str) -> DataFrame:
    """Definitions expanded for every store that holds all their inputs: slots and command filled.

    Pairing, expanding and running cost more than moving these short rows, so stores and then runs are dealt evenly
    over all tasks.
    """
    tasks = max(spark.sparkContext.defaultParallelism * 4, int(spark.conf.get("spark.sql.shuffle.partitions")))
    tools = parsed_tools(spark, base).where(F.col("tool_id").isNotNull())
    known = stores(spark, base).dropna().repartition(tasks, "hash", "key_file")
    ready = stages.ready_tools(known, tools, load(spark, base, "artifacts")).repartition(tasks, "hash", "key_file", "tool_id")
    ins, outs, cmd = stages.expand(F.col("key_file"), F.col("inputs"), F.col("outputs"), F.col("command"))
    return ready.select("hash", "key_file", "tool_id", ins.alias("inputs"), outs.alias("outputs"), cmd.alias("command"), "env", "redirect")


def tool_stage(spark: SparkSession, base: str, program: stages.Program = stages.run_command,
               out_dir: str | None = None) -> DataFrame:
    """Run every ready stage's expanded command for every store, capture exit code and output, store outputs.

    Only stages whose inputs are all present run (the anti-join happens before the expensive step).  The
    runs are written once to ``runs/`` (so no program runs twice when the result is read again), and the
    files they produced to ``stored/``, partitioned by hash prefix in the catalogue's layout, ready to be
    appended to the catalogue.  Returns the runs with the names of their stored outputs.
    """
    target = out_dir or scratch_dir(spark, "tool_stage")
    stages.run_stage(ready_stages(spark, base), program).write.mode("overwrite").parquet(f"{target}/runs")
    runs = spark.read.parquet(f"{target}/runs")
    write_by_hash_prefix(stages.stored_outputs(runs, store_dirs(spark, base)), f"{target}/stored")
    return runs.select(
        "hash", "key_file", "tool_id", "command", "exit_code", "success", "stdout", "stderr", "redirect",
        "outputs", F.transform("produced", lambda f: f["name"]).alias("stored"),
    )


def process_log(spark: SparkSession, base: str, program: stages.Program = stages.run_command, runs: str | None = None) -> DataFrame:
    """Text log of every stage run.

    ``runs`` is the folder that :func:`tool_stage` wrote its runs to (``<out_dir>/runs``): their logs are made
    from it and no program runs again.  Without it the stages run first.
    """
    return stages.process_log(spark.read.parquet(runs) if runs else tool_stage(spark, base, program))
