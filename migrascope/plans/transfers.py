"""Jobs over the native job's copy log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from migrascope.operators import transfers as ops
from migrascope.sources import load


def copy_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per input line: backend and count, bytes and time of files fetched and pushed."""
    return ops.per_line(ops.distinct_transfers(load(spark, base, "transfers")))


def transfer_throughput(spark: SparkSession, base: str) -> DataFrame:
    """Daily files, bytes and throughput per backend and direction."""
    return ops.daily_throughput(ops.distinct_transfers(load(spark, base, "transfers")))


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating what the jobs
# above return; the test suite compares each job with its statement.

COPY_METRICS_SQL = """
with t as (select distinct * from transfers)
select line_id, min(backend) as backend,
       count(*) filter (where direction = 'get') as get_n,
       coalesce(sum(bytes) filter (where direction = 'get'), 0) as get_bytes,
       coalesce(sum(millis) filter (where direction = 'get'), 0) as get_ms,
       count(*) filter (where direction = 'put') as put_n,
       coalesce(sum(bytes) filter (where direction = 'put'), 0) as put_bytes,
       coalesce(sum(millis) filter (where direction = 'put'), 0) as put_ms
from t group by line_id
"""

TRANSFER_THROUGHPUT_SQL = """
with t as (select distinct * from transfers)
select (date '1970-01-01' + (epoch_us("at") // 86400000000)::int) as day, backend, direction,
       count(*) as files, sum(bytes) as bytes, coalesce(sum(millis), 0) as timed_ms,
       case when coalesce(sum(millis), 0) = 0 then null
            else (coalesce(sum(bytes) filter (where millis is not null), 0) / 1000000.0)
                 / (sum(millis) / 1000.0) end as mb_per_s
from t group by 1, 2, 3
"""
