"""Restarts of the status streams: files arrive over two runs, copies land in other micro-batches."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from migrascope.streaming import status_stream
from tests import brute
from tests.compare import assert_same, spark_rows


def split_with_copies(base: str, folder: str, parts: int = 4) -> list[tuple[str, str]]:
    """Write the status table as ``parts`` files in a shuffled order, each also repeating rows of another.

    The files are staged next to ``folder``; :func:`publish` moves them in.
    """
    staging = folder + "-staging"
    os.makedirs(staging)
    table = pq.read_table(os.path.join(base, "status_messages.parquet"))
    n = table.num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)
    chunks = [order[k::parts] for k in range(parts)]
    names = []
    for k, rows in enumerate(chunks):
        copies = chunks[(k + 1) % parts][::5]
        part = table.take(pa.array(rows + copies))
        name = f"part-{k}.parquet"
        names.append((os.path.join(staging, name), os.path.join(folder, name)))
        pq.write_table(part, names[-1][0])
    return names


def publish(names: list[tuple[str, str]]) -> None:
    """Make staged files visible to the stream (renamed into place whole)."""
    for staged, final in names:
        os.rename(staged, final)


def test_verdict_stream_resumes_without_double_counting(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    src = os.path.join(scratch, "queue")
    os.makedirs(src)
    names = split_with_copies(base, src)
    state = os.path.join(scratch, "state")
    publish(names[:2])
    status_stream.maintain_verdicts(spark, src, state, max_files_per_trigger=1)
    publish(names[2:])
    status_stream.maintain_verdicts(spark, src, state, max_files_per_trigger=1)
    got = spark_rows(status_stream.current_verdicts(spark, state))
    assert_same(got, brute.status_stream_verdict(base), ["queue"])
    batches = [d for d in os.listdir(os.path.join(state, "verdicts")) if d.startswith("batch_id=")]
    assert len(batches) >= 2


def test_event_stream_resumes_exactly_once(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    src = os.path.join(scratch, "queue")
    os.makedirs(src)
    names = split_with_copies(base, src)
    state = os.path.join(scratch, "state")
    publish(names[:3])
    query, events = status_stream.ingest_events(spark, src, state, max_files_per_trigger=1)
    query.awaitTermination()
    publish(names[3:])
    query, events = status_stream.ingest_events(spark, src, state, max_files_per_trigger=1)
    query.awaitTermination()
    got = spark_rows(spark.read.parquet(events).select(*status_stream.EVENT_COLUMNS))
    assert_same(got, brute.stream_status(base), ["msg_id"])
