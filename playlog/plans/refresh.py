"""All reports at once: from a freshly saved plays table, or from stored sums that new loads add to."""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.operators import reports as r
from playlog.operators.cleaning import curate
from playlog.operators.summaries import CALENDAR_SCHEMA, SONGS_SCHEMA, calendar_totals, song_totals
from playlog.plans.common import history, plays
from playlog.plans.ingest import load_new_files
from playlog.schema import EXPORT_FILES, LANDED_EXPORTS
from playlog.sources import loads
from playlog.sources.tables import load_table, read_table, save_table, work_dir

# Reports that need single songs or artists, then totals and those on calendar and platforms.
SONG_REPORTS = [
    r.distinct_songs,
    r.distinct_artists,
    r.top_artists_by_plays,
    r.top_artists_by_songs,
    r.top_songs_by_plays,
    r.top_artists_by_time,
    r.top_songs_by_time,
    r.unique_song_counts,
]
CALENDAR_REPORTS = [
    r.total_plays,
    r.total_hours,
    r.plays_by_year,
    r.hours_by_year,
    r.peak_day_by_plays,
    r.peak_day_by_time,
    r.daily_hours_in_years,
    r.plays_by_weekday,
    r.hours_by_weekday,
    r.plays_by_month,
    r.hours_by_month,
    r.plays_by_platform,
    r.hours_by_platform,
    r.minutes_by_weekday_hour,
    r.minutes_by_hour,
]
REPORTS = SONG_REPORTS + CALENDAR_REPORTS

# The load that holds the sums over the history from before the first update.
HISTORY_LOAD = "history"


def measures(report: DataFrame, name: str) -> DataFrame:
    """A report as rows ``report, labels, measure, value``: one per report row and column of type bigint or double."""
    values = [c for c, kind in report.dtypes if kind in ("bigint", "double")]
    labels = [F.col(c).cast("string") for c in report.columns if c not in values]
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in values]))
    return report.select(
        F.lit(name).alias("report"), F.array(*labels).cast("array<string>").alias("labels"), each.alias("m")
    ).select("report", "labels", "m.*")


def play_sums(cleaned: DataFrame) -> dict[str, DataFrame]:
    """The sums over cleaned plays that all reports can be answered from."""
    return {"songs": song_totals(cleaned), "calendar": calendar_totals(cleaned)}


def all_reports(songs: DataFrame, calendar: DataFrame) -> DataFrame:
    """All reports over the sums of ``play_sums``, as one table of measures."""
    found = [measures(report(songs), report.__name__) for report in SONG_REPORTS]
    return reduce(DataFrame.union, found + [measures(report(calendar), report.__name__) for report in CALENDAR_REPORTS])


def reports_from_table(spark: SparkSession, table: str) -> DataFrame:
    """All reports over a saved plays table, as one table of measures.

    The table is read once for each kind of sum, not once for each report.
    """
    folder = work_dir(spark, "report-sums")
    stored = {}
    for name, sums in play_sums(load_table(spark, table)).items():
        path = posixpath.join(folder, name)
        sums.write.parquet(path)
        stored[name] = spark.read.schema(sums.schema).parquet(path)
    return all_reports(**stored)


def refresh_all_reports(spark: SparkSession, data_dir: str, table: str = "plays") -> DataFrame:
    """Clean the history, replace the plays table with the result, and read all reports from that table."""
    path = posixpath.join(work_dir(spark, "tables"), table)
    save_table(plays(spark, data_dir), table, path=path, partition_by="year")
    return reports_from_table(spark, table)


def report_sums(raw: DataFrame) -> dict[str, DataFrame]:
    """What a load stores for the reports: sums over its cleaned plays."""
    return play_sums(curate(raw))


def reports_from_sums(spark: SparkSession, store: str) -> DataFrame:
    """All reports over the sums of every committed load, as one table of measures."""
    songs = loads.committed_results(spark, store, "songs", SONGS_SCHEMA)
    calendar = loads.committed_results(spark, store, "calendar", CALENDAR_SCHEMA)
    return all_reports(songs, calendar)


def update_reports_from_new_loads(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """All reports after loading the landed files that are new, from stored sums.

    The first run on a ``store`` sums up the history once. Each run then adds
    the new files' records, their ledger entries and their sums in one commit,
    and reads nothing of the old history. A run that is stopped leaves nothing
    behind that counts, and one without new files gives the same rows.
    """
    store = store or work_dir(spark, "reports")
    if loads.committed_loads(spark, store).where(F.col("load_id") == HISTORY_LOAD).isEmpty():
        loads.write_results(spark, report_sums(history(spark, data_dir)), store, HISTORY_LOAD)
    landed, ledger = read_table(spark, data_dir, LANDED_EXPORTS), read_table(spark, data_dir, EXPORT_FILES)
    load_new_files(spark, landed, ledger, store, results=report_sums)
    return reports_from_sums(spark, store)
