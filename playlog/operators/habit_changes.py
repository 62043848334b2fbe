"""When an account's weekly listening moved to another level, and stayed there.

Of all ways to cut an account's weeks into stretches, the one is taken whose
weeks lie closest to the mean of their stretch, where each cut has its price. It is
found by dynamic programming: the best way to cut the weeks up to some end
consists of the best way up to its last cut, and one more stretch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.operators.sequences import HOUR_MS
from playlog.operators.unusual_days import daily_listening

# Half of all normal values lie within this many standard deviations.
HALF_WITHIN = 0.6745


def best_cuts(values: np.ndarray, price: float, shortest: int) -> list[int]:
    """Where to cut ``values`` so that squared distances from the stretches' means plus ``price`` per cut are least.

    Stretches have ``shortest`` values at least. Fewer than twice as many values are never cut.
    """
    n = len(values)
    centred = values - values.mean() if n else values
    total, squares = np.append(0, np.cumsum(centred)), np.append(0, np.cumsum(centred**2))
    best, last = np.append(0, np.full(n, np.inf)), np.zeros(n + 1, np.int64)
    for end in range(shortest, n + 1):
        start = np.arange(end - shortest + 1)
        apart = squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start)
        whole = best[start] + apart + price * (start > 0)
        last[end] = whole.argmin()
        best[end] = whole[last[end]]
    cuts, end = [], n
    while last[end]:
        end = int(last[end])
        cuts.append(end)
    return cuts[::-1]


def usual_noise(values: np.ndarray) -> float:
    """The standard deviation of single values, from the steps between neighbours, which a change of level hardly affects."""
    steps = np.diff(values) / np.sqrt(2)
    if not len(steps):
        return 0.0
    # More than half of the steps may be 0, as in mostly silent accounts.
    return float(np.median(np.abs(steps)) / HALF_WITHIN or steps.std())


def weekly_hours(p: DataFrame) -> DataFrame:
    """``account_id, week, starts_on, hours`` for each full week since the account's first play, silent weeks with 0."""
    days = daily_listening(p).withColumn("first", F.min("date").over(Window.partitionBy("account_id")))
    week = F.floor(F.date_diff("date", "first") / 7).cast("int").alias("week")
    weeks = days.groupBy("account_id", week).agg(
        F.min("date").alias("starts_on"), (F.sum("listened_ms") / HOUR_MS).alias("hours"), F.count(F.lit(1)).alias("days")
    )
    return weeks.where("days = 7").drop("days")


def habit_changes(p: DataFrame, shortest_weeks: int = 4, strictness: float = 3.0) -> DataFrame:
    """``(account_id, changed_on, hours_before, hours_after)``: when weekly hours changed for at least ``shortest_weeks``.

    The hours are means per week of the stretches before and after the change. A cut costs
    ``strictness`` times the logarithm of the number of weeks, in squared
    deviations of single weeks, so higher values report clearer changes only.
    Weeks count from an account's first play; a last part of a week is left out.
    Missing and negative lengths count as 0, plays without a date are ignored.

    One task handles all weeks of an account, which the calendar bounds.
    """

    def changes(weeks: pd.DataFrame) -> pd.DataFrame:
        weeks = weeks.sort_values("week")
        hours = weeks["hours"].to_numpy()
        noise = usual_noise(hours)
        cuts = best_cuts(hours, strictness * np.log(len(hours)) * noise**2, shortest_weeks) if noise else []
        means = [part.mean() for part in np.split(hours, cuts)]
        return pd.DataFrame(
            {
                "account_id": weeks["account_id"].iloc[: len(cuts)].to_numpy(),
                "changed_on": weeks["starts_on"].iloc[cuts].to_numpy(),
                "hours_before": means[:-1],
                "hours_after": means[1:],
            }
        )

    schema = "account_id long, changed_on date, hours_before double, hours_after double"
    return weekly_hours(p).groupBy("account_id").applyInPandas(changes, schema)
