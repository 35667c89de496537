"""Reports on status queues that have fallen quiet.

A queue is quiet after an arrival that nothing follows for a set time.  The stream never keeps single messages for
this: it counts time in slots as long as the wanted silence.  Two arrivals in one slot are always closer than that,
so a slot never holds a silence, and its first and last arrival are enough to find those between slots.  A queue
with a third of all messages is thus one row per slot and stage.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from migrascope.operators import status
from migrascope.streaming.status_stream import read_stream, state_dir

SILENCE = datetime.timedelta(hours=1)

SLOTS = (
    "queue string, slot long, stage string, first timestamp, last timestamp, messages long, "
    "latest struct<seq: long, msg_id: long, flag: boolean>"
)


def _slots(messages: DataFrame, silence: datetime.timedelta) -> DataFrame:
    """First and last arrival, number of messages and latest flag per queue, slot and stage."""
    micros = silence // datetime.timedelta(microseconds=1)
    flag = F.when((F.col("kind") == "status") & F.col("stage").isNotNull(), F.struct("seq", "msg_id", "flag"))
    slot = F.expr(f"(unix_micros(arrived_at) - pmod(unix_micros(arrived_at), {micros}L)) div {micros}L")
    return status.parse_message(messages).groupBy("queue", slot.alias("slot"), "stage").agg(
        F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"), F.count("*").alias("messages"), F.max(flag).alias("latest")
    )


def follow_queues(spark: SparkSession, source: str, silence: datetime.timedelta = SILENCE, target: str | None = None,
                  available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the stream that follows the queues at ``source``; returns ``(query, folder)``.

    Messages with equal ids count once, however far apart they come.  Each micro-batch writes what it adds to the
    slots to a folder named by its number, which a repeated batch overwrites; so a stopped stream goes on without
    losing or repeating anything.
    """
    folder = target or state_dir(spark, f"quiet-{silence.total_seconds()}", source)

    def add(batch: DataFrame, number: int) -> None:
        _slots(batch, silence).write.mode("overwrite").parquet(f"{folder}/slots/batch={number}")

    messages = read_stream(spark, source, max_files_per_trigger).dropDuplicates(["msg_id"])
    query = messages.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(add)
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="1 minute")
    return query.start(), folder


def quiet_reports(spark: SparkSession, folder: str, silence: datetime.timedelta = SILENCE, now: datetime.datetime | None = None) -> DataFrame:
    """One row per silence that the stream of ``folder`` has seen, in the order of time per queue.

    ``messages`` counts the arrivals since the report before; ``failed`` lists the stages whose latest flag among
    all messages up to then is false.  With ``now``, a queue's last arrival counts as followed by silence only once
    that lasted long enough; without it nothing more is expected to come.
    """
    parts = spark.read.schema(SLOTS).parquet(f"{folder}/slots")
    wait = F.make_dt_interval(secs=F.lit(silence.total_seconds()))
    by_time = Window.partitionBy("queue").orderBy("slot")
    slots = parts.groupBy("queue", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("messages").alias("messages"))
    begins = F.coalesce(F.col("first") - F.lag("last").over(by_time) >= wait, F.lit(True))
    numbered = slots.withColumn("begins", begins).withColumn("report_no", F.sum(F.col("begins").cast("long")).over(by_time))
    reports = numbered.groupBy("queue", "report_no").agg(F.max("last").alias("quiet_since"), F.sum("messages").alias("messages"))
    if now is not None:
        reports = reports.where(F.col("quiet_since") + wait <= F.lit(now))

    # A stage's flag holds from the report in which it came until the one before its next message.
    flags = parts.where("latest is not null").groupBy("queue", "slot", "stage").agg(F.max("latest").alias("latest"))
    flags = flags.join(numbered.select("queue", "slot", "report_no"), ["queue", "slot"]).groupBy("queue", "stage", "report_no").agg(F.max("latest").alias("latest"))
    by_report = Window.partitionBy("queue", "stage").orderBy("report_no")
    last = numbered.groupBy("queue").agg(F.max("report_no").alias("last_no"))
    held = flags.select(
        "queue", "stage", "report_no", F.max("latest").over(by_report).alias("latest"), (F.lead("report_no").over(by_report) - 1).alias("until")
    ).where("not latest.flag").join(last, "queue")
    failed = held.select("queue", "stage", F.explode(F.sequence("report_no", F.coalesce("until", "last_no"))).alias("report_no"))
    failed = failed.groupBy("queue", "report_no").agg(F.sort_array(F.collect_list("stage")).alias("failed"))
    none = F.array().cast("array<string>")
    return reports.join(failed, ["queue", "report_no"], "left").select(
        "queue", "report_no", "quiet_since", "messages", F.coalesce("failed", none).alias("failed"), F.col("failed").isNull().alias("verdict")
    )


def quiet_queue_reports(spark: SparkSession, base: str) -> DataFrame:
    """Follow the status queues until caught up; returns the report of every silence."""
    query, folder = follow_queues(spark, f"{base.rstrip('/')}/status_messages.parquet")
    query.awaitTermination()
    return quiet_reports(spark, folder)
