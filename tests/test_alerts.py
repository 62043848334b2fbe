"""Alerts for plays in two countries at once; all plays here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from playlog.schema import HISTORY_SCHEMA
from playlog.streaming.alerts import country_alerts, keep_country_alerts
from playlog.streaming.io import history_stream

START = dt.datetime(2023, 5, 1)
MINUTE = 60_000


@pytest.fixture
def few_partitions(spark):
    """Each partition has stores of its own, which take longer to open than these few plays need."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def history(spark, plays):
    """Raw history rows for ``(account, country, end in minutes, length in minutes)``."""
    made = []
    for account, country, end, minutes in plays:
        row = dict.fromkeys(HISTORY_SCHEMA.fieldNames())
        ts = (START + dt.timedelta(minutes=end)).strftime("%Y-%m-%dT%H:%M:%SZ") if end is not None else "unknown"
        row.update(ts=ts, account_id=account, conn_country=country, ms_played=minutes and minutes * MINUTE)
        made.append(tuple(row.values()))
    return spark.createDataFrame(made, HISTORY_SCHEMA)


def alerts(df):
    return sorted(
        (r.account_id, r.country, r.other_country, r.start // MINUTE, r.end // MINUTE)
        for r in df.selectExpr(
            "account_id", "country", "other_country",
            f"unix_millis(overlap_start) - unix_millis(timestamp'{START}Z') AS start", f"unix_millis(overlap_end) - unix_millis(timestamp'{START}Z') AS end",
        ).collect()
    )


def plain(plays):
    kept = {(a, c, e - m, e) for a, c, e, m in plays if None not in (a, c, e, m) and c != "ZZ" and 0 < m <= 720}
    return sorted(
        (a, c, d, max(s, t), min(e, f)) for a, c, s, e in kept for b, d, t, f in kept if a == b and c < d and max(s, t) < min(e, f)
    )


def test_table_of_plays(spark):
    rng = random.Random(8)
    plays = [(rng.choice([1, 2, None]), rng.choice(["AU", "NZ", "FR", "ZZ", None]), rng.randrange(3000), rng.choice([None, -1, 0, 3, 59, 60, 200])) for _ in range(250)]
    # Too long to be true, exactly the longest, without a time, and touching only.
    plays += [(3, "AU", 900, 721), (3, "NZ", 800, 10), (4, "AU", 900, 720), (4, "NZ", 190, 10), (5, "AU", None, 5), (6, "AU", 60, 60), (6, "NZ", 120, 60)]
    assert alerts(country_alerts(history(spark, plays + plays[:50]))) == plain(plays)
    assert (4, "AU", "NZ", 180, 190) in plain(plays)
    assert country_alerts(history(spark, plays).limit(0)).count() == 0


def test_plays_of_different_batches_meet_and_old_ones_are_forgotten(spark, scratch, few_partitions):
    base = os.path.join(scratch, "alerts")
    src, out, ck = (os.path.join(base, x) for x in ("src", "out", "ck"))
    day = 24 * 60
    arriving = [
        [(1, "AU", 100, 30), (2, "AU", 100, 30)],
        # Meets a play of the batch before; its repeat raises no second alert.
        [(1, "NZ", 110, 30), (1, "NZ", 110, 30)],
        [(1, "NZ", 110, 30), (9, "AU", 10 * day, 5)],
        [(9, "AU", 10 * day + 1, 5)],
        # Ten days late.
        [(2, "NZ", 110, 30), (9, "FR", 10 * day + 2, 5)],
    ]
    for i, plays in enumerate(arriving):
        history(spark, plays).coalesce(1).write.parquet(os.path.join(src, str(i)))
        keep_country_alerts(history_stream(spark, os.path.join(src, "*")), out, ck)
    assert alerts(spark.read.parquet(out)) == plain([*arriving[0][:1], *arriving[1], *arriving[2], *arriving[3], arriving[4][1]])
    # Only plays of the last day or so are still waiting.
    state = spark.read.format("statestore").option("joinSide", "left").option("operatorId", 0).load(ck)
    assert state.where("value.account_id <> 9").count() == 0 and state.count() > 0


def test_plays_of_a_slot_wait_together(spark, scratch, few_partitions):
    base = os.path.join(scratch, "together")
    src, out, ck = (os.path.join(base, x) for x in ("src", "out", "ck"))
    many = [(1, "AU", 10 * i + 10, 5) for i in range(20)]
    arriving = [many, [(1, "NZ", 55, 30)], [many[3], (1, "NZ", 55, 30), (1, "NZ", 56, 30)]]
    for i, plays in enumerate(arriving):
        history(spark, plays).coalesce(1).write.parquet(os.path.join(src, str(i)))
        keep_country_alerts(history_stream(spark, os.path.join(src, "*")), out, ck)
        if i == 0:
            assert spark.read.format("statestore").option("joinSide", "left").option("operatorId", 0).load(ck).count() == 1
    # Records that arrive again raise no alert again.
    assert alerts(spark.read.parquet(out)) == plain([p for plays in arriving for p in plays])
