"""Per-hash status queues: message parsing, latest status per stage, sticky chains and verdicts.

A queue is named by the content hash.  ``SUCCESS:<flag>:<stage>`` reports a stage's own result,
``FILE:<path>`` a stored file.  The latest status of a stage is the one with the highest queue sequence;
arrival order plays no part.  Redelivered messages are identical rows with the same ``msg_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from migrascope.functions import basename, java_bool

# Stages of the migration chain in execution order.
STAGE_ORDER = [
    ("migrate", 1),
    ("extract_original", 2),
    ("extract_derived", 3),
    ("compare_features", 4),
    ("validate", 5),
    ("report", 6),
]


def stage_number(stage):
    """Position of a chain stage (1..6), null for other names."""
    expr = None
    for name, no in STAGE_ORDER:
        expr = (F.when(stage == name, F.lit(no)) if expr is None else expr.when(stage == name, F.lit(no)))
    return expr


def parse_message(messages: DataFrame) -> DataFrame:
    """Add ``kind``, ``flag``, ``stage`` and ``file`` parsed from ``message``."""
    m = F.col("message")
    is_status = F.coalesce(m.startswith("SUCCESS:"), F.lit(False))
    is_file = F.coalesce(m.startswith("FILE:"), F.lit(False))
    pieces = F.split(m, ":", -1)
    stage = F.try_element_at(pieces, F.lit(3))
    return messages.select(
        "*",
        F.when(is_status, "status").when(is_file, "file").otherwise("other").alias("kind"),
        F.when(is_status, java_bool(F.try_element_at(pieces, F.lit(2)))).alias("flag"),
        F.when(is_status & (stage != ""), stage).alias("stage"),
        F.when(is_file, basename(m.substr(F.lit(6), F.length(m)))).alias("file"),
    )


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per ``msg_id`` (redeliveries are whole-row copies)."""
    return messages.dropDuplicates(["msg_id"])


def flag_text(messages: DataFrame) -> DataFrame:
    """Status messages with the text between the first and second ``:`` and its boolean reading."""
    m = F.col("message")
    text = F.try_element_at(F.split(m, ":", -1), F.lit(2))
    return messages.where(m.startswith("SUCCESS:")).select(
        "msg_id", text.alias("flag_text"), java_bool(text).alias("flag")
    )


def latest(parsed: DataFrame) -> DataFrame:
    """Latest status per ``(queue, stage)``: flag and seq of the highest seq, and the message count.

    Input is de-duplicated parsed messages.  The aggregate is partial before its shuffle, so a hot queue
    reduces to one row per stage and task before it moves.
    """
    status = parsed.where((F.col("kind") == "status") & F.col("stage").isNotNull())
    return status.groupBy("queue", "stage").agg(
        F.max(F.struct("seq", "msg_id", "flag", "sent_at")).alias("w"),
        F.count("*").alias("messages"),
    ).select("queue", "stage", F.col("w.flag").alias("flag"), F.col("w.seq").alias("seq"), "messages",
             F.col("w.sent_at").alias("sent_at"), F.col("w.msg_id").alias("msg_id"))


def verdicts(queues: DataFrame, latest_rows: DataFrame) -> DataFrame:
    """Per queue: AND of its latest stage flags (true without any) and the number of failed stages."""
    agg = latest_rows.groupBy("queue").agg(
        F.bool_and("flag").alias("_all"),
        F.count(F.when(~F.col("flag"), 1)).alias("_failed"),
    )
    return queues.join(agg, "queue", "left").select(
        "queue",
        F.coalesce("_all", F.lit(True)).alias("verdict"),
        F.coalesce("_failed", F.lit(0)).cast("long").alias("failed_stages"),
    )


def sticky(latest_rows: DataFrame) -> DataFrame:
    """Chain the latest stage flags so that one failure fails every later stage of the queue.

    The window partitions by queue over at most six rows per queue (the latest per stage), so even a hot
    queue is a small partition.
    """
    known = latest_rows.withColumn("stage_no", stage_number(F.col("stage"))).where(
        F.col("stage_no").isNotNull()
    )
    w = Window.partitionBy("queue").orderBy("stage_no").rowsBetween(Window.unboundedPreceding, 0)
    return known.select(
        "queue", F.col("stage_no").cast("int"), "stage", F.col("flag").alias("own"),
        F.min(F.col("flag").cast("int")).over(w).cast("boolean").alias("ok"),
    )


def escape_xml(c):
    """Escape ``&``, ``<`` and ``>`` as entities."""
    return F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
                     F.lit(">"), F.lit("&gt;"))


def job_elements(latest_rows: DataFrame) -> DataFrame:
    """``(queue, jobs, jobs_ok)``: an element with name and success of each stage, in byte order; all succeeded."""
    stages = latest_rows.groupBy("queue").agg(
        F.sort_array(F.collect_list(F.struct("stage", "flag"))).alias("stages"), F.bool_and("flag").alias("jobs_ok")
    )
    elements = F.transform("stages", lambda j: F.concat(
        F.lit("<xmljob><name>"), escape_xml(j["stage"]), F.lit("</name><success>"),
        F.when(j["flag"], "true").otherwise("false"), F.lit("</success></xmljob>"),
    ))
    return stages.select("queue", F.array_join(elements, "").alias("jobs"), "jobs_ok")


def render_reports(latest_rows: DataFrame, verdict_rows: DataFrame) -> DataFrame:
    """Report document per queue: each stage's name and success in byte order, then the verdict."""
    body = F.coalesce("jobs", F.lit(""))
    return verdict_rows.join(job_elements(latest_rows), "queue", "left").select(
        "queue",
        F.concat(
            F.lit("<report><hash>"), F.col("queue"), F.lit("</hash>"), body,
            F.lit("<success>"), F.when(F.col("verdict"), "true").otherwise("false"),
            F.lit("</success></report>"),
        ).alias("xml"),
    )
