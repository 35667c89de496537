"""Jobs over the XML stage chain: per-stage results, fan-in of the report stage, latencies, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from migrascope.operators import catalog, fidelity, manifest, rules, status
from migrascope.operators.scans import scan
from migrascope.plans import bundles
from migrascope.plans import status as status_plans
from migrascope.plans.files import parsed_lines_sql
from migrascope.plans.native import native_verdicts
from migrascope.plans.validation import latest_reports
from migrascope.sources import load, scratch_dir
from migrascope.sources.tables import write_by_hash_prefix

# Stages the report stage waits for, by number, and the number of the report stage itself.
REPORT_INPUT_STAGES = [name for name, no in status.STAGE_ORDER if no <= 5]
REPORT_STAGE_NO = 6


def parsed_stage_lines(spark: SparkSession, base: str) -> DataFrame:
    """Stage result lines with a hash, parsed (hash compared as written)."""
    lines = load(spark, base, "stage_lines")
    parsed = manifest.parse(lines, keep=["result_id", "stage", "stage_no", "written_at"])
    return parsed.where(F.col("hash").isNotNull())


def stage_chain(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Per hash and stage: the last run's result, file count, sticky chain verdict and last stage reached.

    Writes the chain table partitioned by hash prefix.  The window partitions by hash over at most one row
    per stage, after the latest run per stage was chosen by a partial aggregate.
    """
    parsed = parsed_stage_lines(spark, base)
    last = parsed.groupBy("hash", "stage_no").agg(
        F.max(F.struct("written_at", "result_id", "stage", "success", F.size("files").alias("files"))).alias("w")
    ).select("hash", "stage_no", "w.stage", F.coalesce("w.success", F.lit(False)).alias("success"), "w.files")
    run = Window.partitionBy("hash").orderBy("stage_no").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("hash")
    chain = last.select(
        "hash", F.col("stage_no").cast("int"), "stage", "success", F.col("files").cast("int"),
        F.min(F.col("success").cast("int")).over(run).cast("boolean").alias("chain_ok"),
        F.max("stage_no").over(whole).cast("int").alias("last_stage"),
    )
    target = out_dir or scratch_dir(spark, "stage_chain")
    write_by_hash_prefix(chain, target)
    return spark.read.parquet(target).drop("hash_prefix")


def stage_fan_in(spark: SparkSession, base: str) -> DataFrame:
    """Per hash: which report inputs (stages 1-5) have lines, whether the report ran, distinct outputs."""
    parsed = parsed_stage_lines(spark, base)
    inputs = F.col("stage_no").between(1, 5)
    files = parsed.where(inputs).select("hash", F.explode("files").alias("f")).where(F.col("f") != "")
    outputs = files.groupBy("hash").agg(F.count_distinct("f").alias("outputs"))
    per = parsed.groupBy("hash").agg(
        F.collect_set(F.when(inputs, F.col("stage_no"))).alias("done"),
        F.max(F.col("stage_no") == REPORT_STAGE_NO).alias("report_written"),
    )
    names = F.array(*[F.struct(F.lit(no).alias("no"), F.lit(n).alias("name")) for n, no in status.STAGE_ORDER if no <= 5])
    missing = F.sort_array(F.transform(F.filter(names, lambda s: ~F.array_contains(F.col("done"), s["no"])), lambda s: s["name"]))
    return per.join(outputs, "hash", "left").select(
        "hash", F.size("done").cast("int").alias("stages_done"), missing.alias("missing"),
        (F.size(missing) == 0).alias("ready"), "report_written",
        F.coalesce("outputs", F.lit(0)).cast("long").alias("outputs"),
    )


def stage_latency(spark: SparkSession, base: str) -> DataFrame:
    """Seconds between the first line of each stage and the first line of the stage before it."""
    parsed = parsed_stage_lines(spark, base)
    first = parsed.groupBy("hash", "stage_no").agg(F.min("written_at").alias("t"))
    prev = first.select("hash", (F.col("stage_no") + 1).alias("stage_no"), F.col("t").alias("pt"))
    return first.join(prev, ["hash", "stage_no"]).where(F.col("stage_no") > 1).select(
        "hash", F.col("stage_no").cast("int"),
        ((F.unix_micros("t") - F.unix_micros("pt")) / F.lit(1_000_000.0)).alias("seconds"),
    )


def stage_latency_profile(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Per stage: how many hashes reached it from the stage before, and how long that took.

    ``n`` and ``max_seconds`` are exact; ``p50``/``p95`` are approximate percentiles (relative rank error
    at most ``1 / accuracy``) from one partial aggregate per stage, so no stage's values are gathered in
    one place.
    """
    q = F.percentile_approx("seconds", [0.5, 0.95], accuracy)
    return stage_latency(spark, base).groupBy("stage_no").agg(
        F.count("*").alias("n"), q.alias("q"), F.max("seconds").alias("max_seconds"),
    ).select("stage_no", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), "max_seconds")


def verdict_history(spark: SparkSession, base: str) -> DataFrame:
    """Per hash, its first verdict and every later change as stages ran again.

    A verdict is true while the newest result of every stage is.  It can only turn false when no stage had
    failed before, so the failed stages are those whose results failed at that very moment.
    """
    lines = parsed_stage_lines(spark, base).where("hash <> ''").select(
        "hash", "stage", F.col("written_at").alias("at"), F.coalesce("success", F.lit(False)).alias("flag"),
        F.struct(F.lit(0).alias("source"), F.col("result_id").cast("long").alias("first"), F.lit(0).cast("long").alias("second")).alias("rank"),
    )
    messages = status_plans.parsed_messages(spark, base).where("kind = 'status' and stage is not null").select(
        F.col("queue").alias("hash"), "stage", F.col("sent_at").alias("at"), F.coalesce("flag", F.lit(False)).alias("flag"),
        F.struct(F.lit(1).alias("source"), F.col("seq").cast("long").alias("first"), F.col("msg_id").cast("long").alias("second")).alias("rank"),
    )
    newest = lines.union(messages).groupBy("hash", "stage", "at").agg(F.max_by("flag", "rank").alias("flag"))
    # A hash may have a large share of all results, so its history is scanned hour by hour.
    hour = F.date_trunc("hour", "at")
    known = scan(newest, ["hash", "stage"], hour, "at", previous={"before": "flag"}).withColumn("before", F.coalesce("before", F.lit(True)))
    moments = known.groupBy("hash", "at").agg(
        F.sum(F.col("before").cast("int") - F.col("flag").cast("int")).alias("more"),
        F.sort_array(F.collect_list(F.when(~F.col("flag"), F.col("stage")))).alias("failed"),
    )
    target = f"{scratch_dir(spark, 'verdict_history')}/moments"
    moments.withColumn("one", F.lit(1)).write.parquet(target)  # each scan reads its rows twice
    judged = scan(spark.read.parquet(target), ["hash"], hour, "at", running={"open": "more", "moment": "one"})
    verdict = F.col("open") == 0
    changes = judged.where((F.col("moment") == 1) | (verdict != (F.col("open") - F.col("more") == 0))).withColumn("verdict", verdict)
    numbered = scan(changes, ["hash"], hour, "at", running={"change_no": "one"})
    return numbered.select("hash", F.col("change_no").cast("int").alias("change_no"), F.col("at").alias("changed_at"), "verdict", "failed")


def workflow_verdicts(spark: SparkSession, base: str, latest: DataFrame | None = None) -> DataFrame:
    """Report-stage verdict per hash (a pure plan): latest stage statuses, latest validity and SSIM."""
    latest = latest if latest is not None else status_plans.latest_status(spark, base).select("queue", "stage", "flag")
    queues = load(spark, base, "status_messages").select(F.col("queue")).distinct()
    st = latest.groupBy("queue").agg(F.bool_and("flag").alias("_ok"), F.count("*").alias("_n"))
    valid = rules.valid_flag(latest_reports(spark, base).select("hash", "report_id", "xml")).select(
        F.col("hash").alias("queue"), "valid"
    )
    sidecars = load(spark, base, "sidecars").select("sidecar_id", "hash", "name", "text")
    ssim = fidelity.first_per_hash(fidelity.ssim_values(sidecars), "ssim").select(F.col("hash").alias("queue"), "ssim")
    out = queues.join(st, "queue", "left").join(valid, "queue", "left").join(ssim, "queue", "left")
    statuses_ok = F.coalesce("_ok", F.lit(True))
    verdict = statuses_ok & F.coalesce(F.col("valid"), F.lit(True)) & F.coalesce(F.col("ssim") > 0.9, F.lit(True)) & F.coalesce(~F.isnan("ssim"), F.lit(True))
    return out.select(
        F.col("queue").alias("hash"), F.coalesce("_n", F.lit(0)).cast("int").alias("stages"),
        statuses_ok.alias("statuses_ok"), "valid", "ssim", verdict.alias("verdict"),
    )


def workflow_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Report stage per hash: latest stage statuses, latest validity and SSIM into one verdict.

    Writes the report document per hash, then a bundle per reported hash with stored files (marker from
    this verdict, the report as ``report.xml``), and only then retires the reported hashes' catalogue rows
    into a rewritten catalogue table.
    """
    latest = status_plans.latest_status(spark, base).select("queue", "stage", "flag").cache()
    report = workflow_verdicts(spark, base, latest).cache()
    target = out_dir or scratch_dir(spark, "workflow_report")
    docs = status.render_reports(latest, report.select(F.col("hash").alias("queue"), "verdict"))
    docs.write.mode("overwrite").parquet(f"{target}/reports")
    written = spark.read.parquet(f"{target}/reports").select(F.col("queue").alias("hash"), "xml")
    # Bundle every reported hash that has stored files, marked by this verdict, before retiring its files.
    marks = report.select("hash", F.when(F.col("verdict"), "SUCCESS").otherwise("FAILURE").alias("marker"))
    reported_files = bundles.catalogue(spark, base).join(written.select("hash"), "hash", "left_semi")
    bundles.write_bundles(spark, base, reported_files, marks, f"{target}/bundles", reports=written)
    art = load(spark, base, "artifacts")
    art.join(written.select("hash"), "hash", "left_anti").write.mode("overwrite").parquet(f"{target}/catalogue")
    return report


def verdict_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Per hash: the native per-file verdict against the report stage's verdict, and whether they agree.

    The two pipelines check different things (output plausibility, encode rules and PSNR in the native
    job; stage statuses and SSIM in the report stage), so disagreements point at checks one of them
    lacks.  ``native_lines`` counts listed lines whose original has this hash; ``native_verdict`` holds
    when every such line passed.  ``outcome`` is ``agree``, ``disagree``, ``native_only`` or
    ``report_only``.  Both sides are per-hash aggregates joined on the hash.
    """
    native = native_verdicts(spark, base).where(F.col("hash").isNotNull()).groupBy("hash").agg(
        F.count("*").alias("native_lines"), F.bool_and("verdict").alias("native_verdict")
    )
    report = workflow_verdicts(spark, base).select("hash", F.col("verdict").alias("report_verdict"))
    j = native.join(report, "hash", "full_outer")
    outcome = (
        F.when(F.col("report_verdict").isNull(), "native_only")
        .when(F.col("native_verdict").isNull(), "report_only")
        .when(F.col("native_verdict") == F.col("report_verdict"), "agree")
        .otherwise("disagree")
    )
    return j.select(
        "hash", F.coalesce("native_lines", F.lit(0)).cast("long").alias("native_lines"), "native_verdict",
        "report_verdict", outcome.alias("outcome"),
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating what the jobs
# above return; the test suite compares each job with its statement.

_STAGE_LINES = parsed_lines_sql("stage_lines", "result_id, stage, stage_no, written_at") + """,
p as (select * from parsed where hash is not null)"""

STAGE_CHAIN_SQL = _STAGE_LINES + """,
last as (
  select * from (
    select *, row_number() over (partition by hash, stage_no order by written_at desc, result_id desc) as rn from p
  ) where rn = 1
)
select hash, stage_no::int as stage_no, stage, coalesce(success, false) as success, len(files)::int as files,
       bool_and(coalesce(success, false)) over (
         partition by hash order by stage_no rows between unbounded preceding and current row) as chain_ok,
       (max(stage_no) over (partition by hash))::int as last_stage
from last
"""

STAGE_LATENCY_SQL = _STAGE_LINES + """,
first as (select hash, stage_no, min(written_at) as t from p group by hash, stage_no)
select a.hash, a.stage_no::int as stage_no, (epoch_us(a.t) - epoch_us(b.t)) / 1000000.0 as seconds
from first a join first b on b.hash = a.hash and b.stage_no = a.stage_no - 1
where a.stage_no > 1
"""

STAGE_FAN_IN_SQL = _STAGE_LINES + """,
outs as (
  select hash, count(distinct f)::bigint as outputs
  from (select hash, unnest(files) as f from p where stage_no between 1 and 5) where f <> '' group by hash
),
per as (
  select hash, list(distinct stage_no) filter (where stage_no between 1 and 5) as done,
         bool_or(stage_no = 6) as report_written
  from p group by hash
),
m as (
  select hash, report_written, coalesce(done, []) as done,
         list_sort(list_transform(
           list_filter([{'no': 1, 'name': 'migrate'}, {'no': 2, 'name': 'extract_original'},
                        {'no': 3, 'name': 'extract_derived'}, {'no': 4, 'name': 'compare_features'},
                        {'no': 5, 'name': 'validate'}], lambda s: not list_contains(coalesce(done, []), s.no)),
           lambda s: s.name)) as missing
  from per
)
select m.hash, len(done)::int as stages_done, missing, len(missing) = 0 as ready, report_written,
       coalesce(o.outputs, 0)::bigint as outputs
from m left join outs o on o.hash = m.hash
"""
