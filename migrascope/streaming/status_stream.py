"""Structured Streaming over the status queues.

Two restartable streams read the status messages as files arrive:

* :func:`ingest_events` appends every message once per ``msg_id`` to an event table.  De-duplication
  uses the stream's state store (kept in the checkpoint), so copies that arrive in different
  micro-batches or after a restart are still dropped; the file sink's commit log makes the append
  exactly once.
* :func:`maintain_verdicts` keeps the latest status per ``(queue, stage)`` in streaming state (highest
  sequence wins, arrival order does not matter, copies change nothing) and writes each micro-batch's
  changed stage rows; a second stream folds those changes per queue with ``applyInPandasWithState`` and
  writes the new verdict of every touched queue.  Writes go to folders named by the batch id and are
  overwritten on replay, so a retried batch never double counts.

The stage table is an aggregate, which runs partially before its shuffle, so a hot queue does not load
one task; the per-queue fold then sees at most one row per stage and upstream batch.
"""

from __future__ import annotations

import hashlib
import json
import sys
from typing import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from migrascope.operators import status
from migrascope.plans.status import PARSED_MESSAGES_CTE
from migrascope.sources.tables import checkpoint_root

EVENT_COLUMNS = ["msg_id", "queue", "seq", "kind", "flag", "stage", "sent_at", "arrived_at"]


def _glob_literal(path: str) -> str:
    """A glob matching exactly ``path`` (file-stream sources list folders or globs, not single files)."""
    path = path.rstrip("/")
    return path[:-1] + f"[{path[-1]}]"


def read_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Status messages at ``source`` (a Parquet folder or file) as a streaming DataFrame."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_glob_literal(source))


def state_dir(spark: SparkSession, job: str, source: str) -> str:
    """Checkpoint and output folder of ``job`` over ``source``; the same inputs resume the same state."""
    key = hashlib.sha1(f"{job}:{source}".encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/migrascope-streams/{job}-v2-{key}"


def ingest_events(spark: SparkSession, source: str, target: str | None = None, available_now: bool = True,
                  max_files_per_trigger: int | None = None):
    """Start the event ingestion stream; returns ``(query, event_table_path)``.

    Every ``msg_id`` ever seen stays in the de-duplication state, so a copy is dropped however late it
    comes and no message is lost.
    """
    base = target or state_dir(spark, "events", source)
    stream = status.parse_message(read_stream(spark, source, max_files_per_trigger))
    parsed = stream.dropDuplicates(["msg_id"])
    query = (
        parsed.select(*EVENT_COLUMNS).writeStream.format("parquet")
        .option("checkpointLocation", f"{base}/checkpoint").option("path", f"{base}/events")
        .outputMode("append")
    )
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="10 seconds")
    return query.start(), f"{base}/events"


def stage_state(stream: DataFrame) -> DataFrame:
    """Streaming latest status per (queue, stage): max of (seq, msg_id, flag)."""
    parsed = status.parse_message(stream).where((F.col("kind") == "status") & F.col("stage").isNotNull())
    return parsed.groupBy("queue", "stage").agg(F.max(F.struct("seq", "msg_id", "flag")).alias("w")).select(
        "queue", "stage", F.col("w.seq").alias("seq"), F.col("w.msg_id").alias("msg_id"), F.col("w.flag").alias("flag")
    )


CHANGE_SCHEMA = "queue string, stage string, seq bigint, msg_id bigint, flag boolean"
VERDICT_SCHEMA = "queue string, stages int, failed array<string>, verdict boolean"
QUEUE_STATE_SCHEMA = "latest string"


def fold_queue(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge one queue's stage changes into its kept latest-per-stage map and emit its new verdict.

    The state is a JSON object ``stage -> [seq, msg_id, flag]``; a change replaces a stage's entry when
    its ``(seq, msg_id)`` is higher, so replays and copies change nothing.  A queue's input here is at
    most one row per stage and upstream micro-batch, never its raw messages.
    """
    (queue,) = key
    latest = json.loads(state.get[0]) if state.exists else {}
    for pdf in batches:
        for stage, seq, msg_id, flag in zip(pdf["stage"], pdf["seq"], pdf["msg_id"], pdf["flag"]):
            new = [int(seq), int(msg_id), bool(flag)]
            old = latest.get(stage)
            if old is None or new[:2] > old[:2]:
                latest[stage] = new
    state.update((json.dumps(latest, sort_keys=True),))
    failed = sorted(stage for stage, (_, _, flag) in latest.items() if not flag)
    yield pd.DataFrame({"queue": [queue], "stages": [len(latest)], "failed": [failed], "verdict": [not failed]})


def maintain_verdicts(spark: SparkSession, source: str, target: str | None = None, available_now: bool = True,
                      max_files_per_trigger: int | None = None):
    """Run the two verdict streams; returns ``(queries, folder)`` with ``changes/`` and ``verdicts/`` tables.

    The first stream keeps the latest status per ``(queue, stage)`` in an aggregate (partial before its
    shuffle) and writes each micro-batch's changed rows to ``changes/batch_id=N``.  The second reads those
    change files as a stream, folds them per queue in :func:`fold_queue` (state kept in its checkpoint)
    and writes the new verdict of every touched queue to ``verdicts/batch_id=N``.  Each micro-batch reads
    only what changed, never the history.  Folders named by batch id are overwritten on replay and the
    fold is idempotent, so a retried batch never double counts.

    With ``available_now`` the streams run one after the other until caught up and the returned queries
    have ended; otherwise both run continuously.
    """
    base = target or state_dir(spark, "verdicts", source)
    changes = f"{base}/changes"

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.select("queue", "stage", "seq", "msg_id", "flag").write.mode("overwrite").parquet(
            f"{changes}/batch_id={batch_id}"
        )

    def write_verdicts(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/verdicts/batch_id={batch_id}")

    # The change folder must exist before the second stream lists it, and the verdict table before it is
    # read, even when no status message has arrived yet.
    spark.createDataFrame([], CHANGE_SCHEMA).write.mode("append").parquet(f"{changes}/batch_id=-1")
    spark.createDataFrame([], VERDICT_SCHEMA).write.mode("append").parquet(f"{base}/verdicts/batch_id=-1")

    first = (
        stage_state(read_stream(spark, source, max_files_per_trigger)).writeStream.outputMode("update")
        .option("checkpointLocation", f"{base}/checkpoint").foreachBatch(write_changes)
    )
    first = first.trigger(availableNow=True) if available_now else first.trigger(processingTime="10 seconds")
    q1 = first.start()
    if available_now:
        q1.awaitTermination()
    # A replayed upstream batch rewrites its change files; the files it removed may already be listed here.
    # Skipping them is safe: the rewritten files hold the same rows and arrive as new files.
    folded = (
        spark.readStream.schema(CHANGE_SCHEMA).option("recursiveFileLookup", "true")
        .option("ignoreMissingFiles", "true").parquet(changes)
        .groupBy("queue")
        .applyInPandasWithState(fold_queue, VERDICT_SCHEMA, QUEUE_STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    )
    second = (
        folded.writeStream.outputMode("update")
        .option("checkpointLocation", f"{base}/checkpoint-verdicts").foreachBatch(write_verdicts)
    )
    second = second.trigger(availableNow=True) if available_now else second.trigger(processingTime="10 seconds")
    q2 = second.start()
    if available_now:
        q2.awaitTermination()
    return (q1, q2), base


def current_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Latest verdict per queue over every committed micro-batch of :func:`maintain_verdicts`."""
    v = spark.read.schema(VERDICT_SCHEMA + ", batch_id int").parquet(f"{folder}/verdicts")
    return v.groupBy("queue").agg(F.max(F.struct("batch_id", "stages", "failed", "verdict")).alias("w")).select(
        "queue", F.col("w.stages").alias("stages"), F.col("w.failed").alias("failed"), F.col("w.verdict").alias("verdict")
    )


def stream_status(spark: SparkSession, base: str) -> DataFrame:
    """Run the ingestion stream over the status messages until caught up; return the event table."""
    source = f"{base.rstrip('/')}/status_messages.parquet"
    query, events = ingest_events(spark, source)
    query.awaitTermination()
    return spark.read.parquet(events).select(*EVENT_COLUMNS)


def status_stream_verdict(spark: SparkSession, base: str) -> DataFrame:
    """Run the verdict stream over the status messages until caught up; return the current verdicts."""
    source = f"{base.rstrip('/')}/status_messages.parquet"
    _, folder = maintain_verdicts(spark, source)
    return current_verdicts(spark, folder)



# Reference SQL (DuckDB dialect, tables registered as views under their names) stating what the streams
# above leave behind once the whole table has been read; the test suite compares each job with it.

STREAM_STATUS_SQL = PARSED_MESSAGES_CTE + """
select msg_id, queue, seq, kind, flag, stage, sent_at, arrived_at from parsed
"""

STATUS_STREAM_VERDICT_SQL = PARSED_MESSAGES_CTE + """
select queue, count(*)::int as stages,
       coalesce(list_sort(list(stage) filter (where not flag)), []::varchar[]) as failed,
       bool_and(flag) as verdict
from latest group by queue
"""


# Ship this module's task-side helpers with the stateful function itself, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
