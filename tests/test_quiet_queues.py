"""Reports on quiet status queues, against a plain statement, with rows read in any order and after a stop."""

import datetime
import random

from migrascope.streaming import quiet_queues
from tests import brute

HOUR = datetime.timedelta(hours=1)
START = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)
SCHEMA = "msg_id long, queue string, seq long, message string, arrived_at timestamp"


def expected(rows, silence=HOUR):
    found = set()
    rows = list({r[0]: r for r in rows}.values())
    for queue in {r[1] for r in rows}:
        mine = sorted((r for r in rows if r[1] == queue), key=lambda r: r[4])
        number = messages = 0
        for i, row in enumerate(mine):
            messages += 1
            if i + 1 < len(mine) and mine[i + 1][4] - row[4] < silence:
                continue
            flags = {}
            for _, _, seq, message, at in mine:
                parts = (message or "").split(":")
                if at <= row[4] and parts[0] == "SUCCESS" and len(parts) > 2 and parts[2]:
                    own = next(r[0] for r in mine if r[2] == seq and r[3] == message and r[4] == at)
                    flags[parts[2]] = max(flags.get(parts[2], (-1,)), (seq, own, parts[1].lower() == "true"))
            failed = sorted(s for s, f in flags.items() if not f[2])
            number += 1
            found.add((queue, number, row[4].replace(tzinfo=None), messages, tuple(failed), not failed))
            messages = 0
    return found


def made_up(pick, n):
    """Made-up messages: bursts with silences of just under, exactly and over an hour between them."""
    rows, at = [], {q: START for q in "abc"}
    for i in range(n):
        queue = pick.choice("aaab")
        at[queue] += pick.choice([datetime.timedelta(0), datetime.timedelta(minutes=7), HOUR, HOUR - datetime.timedelta(microseconds=1), 5 * HOUR])
        message = pick.choice(["SUCCESS:true:x", "SUCCESS:false:x", "SUCCESS:TRUE:é", "SUCCESS:no:y", "SUCCESS:false", "FILE:/a", "", None])
        rows.append((i, queue, pick.randrange(10**6), message, at[queue]))
    return [*rows, (n, "c", 1, None, START)]


def report_rows(df):
    return {(r.queue, r.report_no, r.quiet_since, r.messages, tuple(r.failed), r.verdict) for r in df.collect()}


def test_reports_do_not_depend_on_the_order_and_survive_a_stop(spark, scratch):
    rows = made_up(random.Random(4), 300)
    read = rows + rows[:40]
    random.Random(5).shuffle(read)
    source = f"{scratch}/in"
    for part in range(3):
        spark.createDataFrame(read[part::3], SCHEMA).coalesce(2).write.mode("append").parquet(source)
        query, folder = quiet_queues.follow_queues(spark, source, target=f"{scratch}/out", max_files_per_trigger=1)
        query.awaitTermination()
        got = quiet_queues.quiet_reports(spark, folder)
        assert report_rows(got) == expected([r for p in range(part + 1) for r in read[p::3]])
    last = max(r[4] for r in rows)
    early = report_rows(quiet_queues.quiet_reports(spark, folder, now=last))
    assert early < report_rows(got) and all(r[2] + HOUR <= last.replace(tzinfo=None) for r in early)


def test_reports_of_the_status_table(spark, data_root):
    base = f"{data_root}/sf0.001"
    rows = [(m["msg_id"], m["queue"], m["seq"], m["message"], m["arrived_at"]) for m in brute.table(base, "status_messages")]
    got = report_rows(quiet_queues.quiet_queue_reports(spark, base))
    want = expected(rows)
    assert {(*r[:2], *r[3:]) for r in got} == {(*r[:2], *r[3:]) for r in want}
