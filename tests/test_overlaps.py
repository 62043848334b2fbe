"""Time on several devices at once, against a plain sweep over every millisecond border."""

from __future__ import annotations

import datetime as dt
import random
import re

from playlog.operators import overlaps
from playlog.operators.overlaps import simultaneous_use

EPOCH = dt.datetime(2023, 5, 1)


def plain(rows):
    out = []
    for account in {r[0] for r in rows}:
        plays = [(end - ms, end, device) for a, end, ms, device in rows if a == account and device and ms and ms > 0]
        borders = sorted({t for s, e, _ in plays for t in (s, e)})
        found = []
        for t, following in zip(borders, borders[1:]):
            used = {d for s, e, d in plays if s <= t and e >= following}
            if len(used) > 1:
                if found and found[-1][1] == t:
                    found[-1] = (found[-1][0], following, found[-1][2] | used)
                else:
                    found.append((t, following, used))
        out += [(account, EPOCH + dt.timedelta(milliseconds=s), EPOCH + dt.timedelta(milliseconds=e), sorted(d)) for s, e, d in found]
    return sorted(out, key=repr)


def result(spark, rows):
    made = [(a, (EPOCH + dt.timedelta(milliseconds=end)).isoformat(timespec="milliseconds") + "Z", ms, d) for a, end, ms, d in rows]
    found = simultaneous_use(spark.createDataFrame(made, "account_id long, ts string, ms_played long, device string"))
    return sorted(map(tuple, found.collect()), key=repr)


def test_random_plays(spark):
    rng = random.Random(4)
    rows = [(rng.choice([1, 1, 1, 2, None]), rng.randrange(40) * 600_000, rng.randrange(1, 12) * 600_000, rng.choice("abcd")) for _ in range(150)]
    rows += [(a + 10, rng.randrange(2000) * 60_000, rng.randrange(90) * 60_000, rng.choice("abc")) for a in range(30) for _ in range(12)]
    assert result(spark, rows) == plain(rows)
    assert result(spark, rows + rows[:40]) == plain(rows)


def test_device_that_plays_on_around_the_stretch(spark):
    hour = 3_600_000
    rows = [
        (1, 10 * hour, 9 * hour, "phone"), (1, 5 * hour, hour, "car"), (1, 7 * hour, hour, "tv"),
        # Plays that only touch are no overlap; a change of devices at one moment doesn't break a stretch.
        (2, hour, hour, "phone"), (2, 2 * hour, hour, "car"),
        (3, hour, hour, "phone"), (3, 2 * hour, 2 * hour, "car"), (3, 2 * hour, hour, "tv"),
        # Left out.
        (4, hour, hour, "phone"), (4, hour, 0, "car"), (4, hour, None, "car"), (4, hour, hour, None),
    ]
    found = result(spark, rows)
    assert found == plain(rows)
    assert [f[3] for f in found] == [["car", "phone"], ["phone", "tv"], ["car", "phone", "tv"]]


def test_more_plays_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(overlaps, "PLAYS_PER_TASK", 10)
    rows = [(a, i * 600_000, 900_000, "ab"[i % 2]) for a in range(4) for i in range(1, 11)]
    assert result(spark, rows) == plain(rows)
    plays = spark.createDataFrame([(a, "2023-05-01T00:00:00Z", ms, d) for a, _, ms, d in rows], "account_id long, ts string, ms_played long, device string")
    plan = overlaps.simultaneous_use(plays)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(account_id#\d+L, hour#\d+L, 5\)", plan)
