"""Jobs over the per-hash status queues (batch form; the streaming form is in ``migrascope.streaming``)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from migrascope.functions import utc_day
from migrascope.operators import failures, status
from migrascope.sources import load


def parsed_messages(spark: SparkSession, base: str) -> DataFrame:
    """Distinct messages (one per ``msg_id``) with kind, flag, stage and file."""
    m = load(spark, base, "status_messages")
    return status.parse_message(status.distinct_messages(m))


def latest_status(spark: SparkSession, base: str) -> DataFrame:
    return status.latest(parsed_messages(spark, base))


def status_parse(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct status message parsed into kind, flag, stage and file base name."""
    return parsed_messages(spark, base).select("msg_id", "queue", "seq", "kind", "flag", "stage", "file")


def bool_parse(spark: SparkSession, base: str) -> DataFrame:
    """Flag text of every distinct status message and its boolean reading."""
    m = status.distinct_messages(load(spark, base, "status_messages").select("msg_id", "message"))
    return status.flag_text(m)


def status_latest(spark: SparkSession, base: str) -> DataFrame:
    """Latest status per queue and stage (highest sequence wins) and the number of its messages."""
    return latest_status(spark, base).select("queue", "stage", "flag", "seq", "messages")


def workflow_verdict(spark: SparkSession, base: str) -> DataFrame:
    """Per queue: AND of its latest stage statuses (true without any) and the failed stage count."""
    queues = load(spark, base, "status_messages").select("queue").distinct()
    return status.verdicts(queues, latest_status(spark, base))


def sticky_success(spark: SparkSession, base: str) -> DataFrame:
    """Latest stage results chained per queue so that a failure fails every later stage."""
    return status.sticky(latest_status(spark, base))


def report_render(spark: SparkSession, base: str) -> DataFrame:
    """Report document of every queue with a status: each stage's name and success, then the verdict."""
    latest = latest_status(spark, base).select("queue", "stage", "flag").cache()
    queues = latest.select("queue").distinct()
    return status.render_reports(latest, status.verdicts(queues, latest))


def failure_causes(spark: SparkSession, base: str, needs: Mapping[str, Sequence[str]] = failures.STAGE_NEEDS) -> DataFrame:
    """Per queue and stage of the graph ``needs``: its own result, its inherited one, and what first went wrong."""
    queues = load(spark, base, "status_messages").select("queue")
    return failures.failure_causes(queues, latest_status(spark, base), needs)


def stage_failure_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day of the winning message and stage: queues, failures and failure rate."""
    latest = latest_status(spark, base)
    agg = latest.groupBy(utc_day("sent_at").alias("day"), "stage").agg(
        F.count("*").alias("hashes"), F.count(F.when(~F.col("flag"), 1)).alias("failed")
    )
    return agg.select("day", "stage", "hashes", "failed", (F.col("failed") / F.col("hashes")).alias("fail_rate"))


def queue_hotspots(spark: SparkSession, base: str, top: int = 20) -> DataFrame:
    """The ``top`` queues by distinct messages, their share of all traffic and counts by kind.

    Counting is one partial aggregate per queue; the total is the sum of those counts (so the messages
    are read and de-duplicated once), and only the per-queue counts reach the final top-k ranking.
    """
    parsed = parsed_messages(spark, base)
    per_queue = parsed.groupBy("queue").agg(
        F.count("*").alias("messages"),
        F.count(F.when(F.col("kind") == "file", 1)).alias("file_msgs"),
        F.count(F.when(F.col("kind") == "status", 1)).alias("status_msgs"),
    ).cache()
    total = per_queue.agg(F.sum("messages")).first()[0]
    ranked = per_queue.orderBy(F.col("messages").desc(), F.col("queue").asc()).limit(top)
    # The window runs over the ``top`` ranked rows only.
    w = Window.orderBy(F.col("messages").desc(), F.col("queue").asc())
    return ranked.select(
        "queue", F.row_number().over(w).cast("int").alias("rank"), "messages",
        (F.col("messages") / F.lit(float(total) if total else None)).alias("share"), "file_msgs", "status_msgs",
    )


def late_arrivals(spark: SparkSession, base: str, late_after_seconds: int = 3600) -> DataFrame:
    """Status messages that arrived over an hour after sending, and whether they overturned a status.

    ``wins``: the message is the latest of its (queue, stage).  ``overturned``: it wins and another status
    of that pair that arrived before it carries a different flag.

    One partial aggregate per (queue, stage) gives the winner and the first arrival of each flag value
    (flags of status messages are never null), so a late winner is overturning exactly when the first
    arrival with the other flag precedes it.  No message meets the other messages of its pair in a join,
    which keeps a hot queue from gathering in one task.
    """
    parsed = parsed_messages(spark, base).where((F.col("kind") == "status") & F.col("stage").isNotNull())
    parsed = parsed.select("msg_id", "queue", "stage", "flag", "seq", "sent_at", "arrived_at")
    delay = F.unix_micros("arrived_at") - F.unix_micros("sent_at")
    late = parsed.where(delay > F.lit(late_after_seconds * 1_000_000)).withColumn(
        "delay_seconds", F.floor(delay / F.lit(1_000_000)).cast("long")
    )
    pairs = parsed.groupBy("queue", "stage").agg(
        F.max(F.struct("seq", "msg_id")).alias("_w"),
        F.min(F.when(F.col("flag"), F.col("arrived_at"))).alias("_first_true"),
        F.min(F.when(~F.col("flag"), F.col("arrived_at"))).alias("_first_false"),
    )
    cand = late.join(pairs, ["queue", "stage"], "left")
    wins = F.coalesce(F.col("msg_id") == F.col("_w.msg_id"), F.lit(False))
    first_other = F.when(F.col("flag"), F.col("_first_false")).otherwise(F.col("_first_true"))
    overturned = wins & F.coalesce(first_other < F.col("arrived_at"), F.lit(False))
    return cand.select("msg_id", "queue", "stage", "delay_seconds", wins.alias("wins"), overturned.alias("overturned"))


def arrival_lag_daily(spark: SparkSession, base: str, late_after_seconds: int = 3600,
                      accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of sending: messages, how many arrived late, and how long arrival took.

    Shows broker trouble (a day whose messages piled up) before it turns into reports that missed a
    status.  Delays are ``arrived_at - sent_at`` in seconds over distinct messages; ``late`` counts
    delays over ``late_after_seconds``.  ``p50``/``p95`` are approximate (rank error at most
    ``1 / accuracy``); counts and the maximum are exact.  One partial aggregate per day.
    """
    m = status.distinct_messages(load(spark, base, "status_messages").select("msg_id", "sent_at", "arrived_at"))
    delay = (F.unix_micros("arrived_at") - F.unix_micros("sent_at")) / F.lit(1_000_000.0)
    d = m.select(utc_day(F.col("sent_at")).alias("day"), delay.alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.95], accuracy)
    return d.groupBy("day").agg(
        F.count("*").alias("messages"),
        F.count(F.when(F.col("delay") > late_after_seconds, 1)).alias("late"),
        q.alias("q"), F.max("delay").alias("max_delay"),
    ).select(
        "day", "messages", "late", (F.col("late") / F.col("messages")).alias("late_share"),
        F.col("q")[0].alias("p50_delay"), F.col("q")[1].alias("p95_delay"), "max_delay",
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating what the jobs
# above return; the test suite compares each job with its statement.

PARSED_MESSAGES_CTE = """
with m as (select distinct * from status_messages),
p as (
  select msg_id, queue, seq, sent_at, arrived_at, message,
         case when starts_with(message, 'SUCCESS:') then 'status'
              when starts_with(message, 'FILE:') then 'file' else 'other' end as kind,
         string_split(message, ':') as pieces
  from m
),
parsed as (
  select msg_id, queue, seq, sent_at, arrived_at, kind,
         case when kind = 'status' then coalesce(lower(pieces[2]) = 'true', false) end as flag,
         case when kind = 'status' and pieces[3] <> '' then pieces[3] end as stage,
         case when kind = 'file' then regexp_extract(substr(message, 6), '[^/]*$') end as file
  from p
),
latest as (
  select queue, stage, arg_max(flag, seq) as flag, max(seq) as seq, count(*) as messages,
         arg_max(sent_at, seq) as sent_at
  from parsed where kind = 'status' and stage is not null group by queue, stage
)
"""

STATUS_PARSE_SQL = PARSED_MESSAGES_CTE + "select msg_id, queue, seq, kind, flag, stage, file from parsed"

BOOL_PARSE_SQL = """
select msg_id, string_split(message, ':')[2] as flag_text,
       coalesce(lower(string_split(message, ':')[2]) = 'true', false) as flag
from (select distinct msg_id, message from status_messages) where starts_with(message, 'SUCCESS:')
"""

STATUS_LATEST_SQL = PARSED_MESSAGES_CTE + "select queue, stage, flag, seq, messages from latest"

WORKFLOW_VERDICT_SQL = PARSED_MESSAGES_CTE + """
select q.queue, coalesce(bool_and(l.flag), true) as verdict, count(*) filter (where not l.flag) as failed_stages
from (select distinct queue from status_messages) q left join latest l on l.queue = q.queue
group by q.queue
"""

STICKY_SUCCESS_SQL = PARSED_MESSAGES_CTE + """
, known as (
  select queue, stage, flag,
         case stage when 'migrate' then 1 when 'extract_original' then 2 when 'extract_derived' then 3
                    when 'compare_features' then 4 when 'validate' then 5 when 'report' then 6 end as stage_no
  from latest
)
select queue, stage_no::int as stage_no, stage, flag as own,
       bool_and(flag) over (partition by queue order by stage_no rows between unbounded preceding and current row) as ok
from known where stage_no is not null
"""

STAGE_FAILURE_SUMMARY_SQL = PARSED_MESSAGES_CTE + """
select (date '1970-01-01' + (epoch_us(sent_at) // 86400000000)::int) as day, stage,
       count(*) as hashes, count(*) filter (where not flag) as failed,
       count(*) filter (where not flag) / count(*) as fail_rate
from latest group by 1, 2
"""

QUEUE_HOTSPOTS_SQL = PARSED_MESSAGES_CTE + """
, per as (
  select queue, count(*) as messages, count(*) filter (where kind = 'file') as file_msgs,
         count(*) filter (where kind = 'status') as status_msgs
  from parsed group by queue
)
select queue, rank::int as rank, messages, share, file_msgs, status_msgs from (
  select *, row_number() over (order by messages desc, queue) as rank,
         messages / (select count(*) from parsed) as share
  from per
) where rank <= 20
"""

REPORT_RENDER_SQL = PARSED_MESSAGES_CTE + """
select queue,
       '<report><hash>' || queue || '</hash>'
       || string_agg('<xmljob><name>' || replace(replace(replace(stage, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
                     || '</name><success>' || case when flag then 'true' else 'false' end || '</success></xmljob>',
                     '' order by stage)
       || '<success>' || case when bool_and(flag) then 'true' else 'false' end || '</success></report>' as xml
from latest group by queue
"""

LATE_ARRIVALS_SQL = PARSED_MESSAGES_CTE + """,
s as (select * from parsed where kind = 'status' and stage is not null),
w as (
  select queue, stage, msg_id from (
    select queue, stage, msg_id,
           row_number() over (partition by queue, stage order by seq desc, msg_id desc) as rn
    from s
  ) where rn = 1
),
l as (select * from s where epoch_us(arrived_at) - epoch_us(sent_at) > 3600000000)
select l.msg_id, l.queue, l.stage, ((epoch_us(l.arrived_at) - epoch_us(l.sent_at)) // 1000000)::bigint as delay_seconds,
       coalesce(l.msg_id = w.msg_id, false) as wins,
       coalesce(l.msg_id = w.msg_id, false) and exists (
         select 1 from s o
         where o.queue = l.queue and o.stage = l.stage and o.msg_id <> l.msg_id
           and o.arrived_at < l.arrived_at and o.flag <> l.flag
       ) as overturned
from l left join w on w.queue = l.queue and w.stage = l.stage
"""
