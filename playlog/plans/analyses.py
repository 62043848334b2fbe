"""Analyses beyond the headline reports: sessions, transitions, estimates, local time, repeats, names, loyalty."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions.zones import region_zone_names, zone_table
from playlog.operators import graph, history, identities, local_time, loyalty, misspellings, overlaps, sequences, sketches
from playlog.operators.cleaning import curate, drop_incomplete, rename_columns
from playlog.plans.common import PLAYS_SQL, SQL_WALL, history as raw_history, plays, plays_with_account, sql_minutes
from playlog.schema import EXPORT_FILES, IDENTITY_COLUMNS, LISTENERS, RENAMED_EVENTS
from playlog.sources.tables import read_table, save_table, work_dir


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's sessions, split where more than thirty minutes pass between plays."""
    return sequences.listening_sessions(plays_with_account(spark, data_dir), gap_minutes=30)


LISTENING_SESSIONS_SQL = PLAYS_SQL + f"""
, x AS (SELECT account_id, ms_played, {SQL_WALL} AS t FROM plays WHERE date IS NOT NULL),
s AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS st
      FROM x WINDOW w AS (PARTITION BY account_id ORDER BY t)),
g AS (SELECT *, sum(st) OVER (PARTITION BY account_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS sid FROM s)
SELECT account_id, min(t) AS session_start, max(t) AS session_end, count(*) AS plays,
       CAST(sum(ms_played) AS BIGINT) AS listened_ms
FROM g GROUP BY account_id, sid
"""


def elapsed_listening_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each listener really listened: time under overlapping or repeated plays counts once."""
    return sequences.elapsed_time(plays_with_account(spark, data_dir))


ELAPSED_LISTENING_TIME_SQL = PLAYS_SQL + f"""
, x AS (SELECT account_id, ms_played, epoch_ms({SQL_WALL}) AS e FROM plays WHERE date IS NOT NULL AND ms_played > 0),
y AS (SELECT *, e - ms_played AS s, max(e) OVER (PARTITION BY account_id ORDER BY e - ms_played
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM x)
SELECT account_id, CAST(sum(ms_played) AS BIGINT) AS played_ms,
       CAST(sum(greatest(e - greatest(s, before), 0)) AS BIGINT) AS elapsed_ms
FROM y GROUP BY account_id
"""


def simultaneous_platform_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each account played on two or more devices at once, a sign that it is shared."""
    raw = raw_history(spark, data_dir).withColumn("device", F.col("platform"))
    return overlaps.simultaneous_use(curate(raw, extra=["account_id", "device"]))


SIMULTANEOUS_PLATFORM_USE_SQL = f"""
WITH x AS (
  SELECT DISTINCT account_id, platform, epoch_ms(w) - ms_played AS s, epoch_ms(w) AS e
  FROM (SELECT account_id, platform, ms_played, {SQL_WALL} AS w FROM listen_events
        WHERE master_metadata_album_album_name IS NOT NULL AND master_metadata_album_artist_name IS NOT NULL
          AND master_metadata_track_name IS NOT NULL)
  WHERE w IS NOT NULL AND platform IS NOT NULL AND ms_played > 0),
borders AS (SELECT account_id, s AS t FROM x UNION SELECT account_id, e FROM x),
parts AS (SELECT account_id, t, lead(t) OVER (PARTITION BY account_id ORDER BY t) AS next FROM borders),
busy AS (SELECT p.account_id, p.t, p.next, array_agg(DISTINCT x.platform) AS used
         FROM parts p JOIN x ON x.account_id = p.account_id AND x.s <= p.t AND x.e >= p.next
         GROUP BY ALL HAVING count(DISTINCT x.platform) > 1),
marked AS (SELECT *, CASE WHEN lag(next) OVER w = t THEN 0 ELSE 1 END AS opens
           FROM busy WINDOW w AS (PARTITION BY account_id ORDER BY t)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY account_id ORDER BY t) AS stretch FROM marked)
SELECT account_id, make_timestamp(min(t) * 1000) AS overlap_start, make_timestamp(max(next) * 1000) AS overlap_end,
       list_sort(list_distinct(flatten(array_agg(used)))) AS platforms
FROM numbered GROUP BY account_id, stretch
"""


def artist_loyalty_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The estimated share of listeners who stay with an artist longer than each number of days."""
    return loyalty.loyalty_curve(plays_with_account(spark, data_dir), silent_days=90)


ARTIST_LOYALTY_CURVE_SQL = PLAYS_SQL + """
, pairs AS (SELECT min(date) AS f, max(date) AS l FROM plays WHERE date IS NOT NULL GROUP BY account_id, artist_name),
lengths AS (SELECT l - f AS days, count(*) AS n, count(*) FILTER (WHERE (SELECT max(l) FROM pairs) - l > 90) AS ended
            FROM pairs GROUP BY 1),
at_risk AS (SELECT *, sum(n) OVER (ORDER BY days DESC) AS followed FROM lengths)
SELECT CAST(days AS INTEGER) AS days, CAST(followed AS BIGINT) AS followed, ended,
       product(1 - ended / followed) OVER (ORDER BY days) AS staying
FROM at_risk WHERE ended > 0
"""


def misspelt_artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist names that are probably misspellings of a far more played name, from the plays of renamed songs."""
    complete = drop_incomplete(rename_columns(read_table(spark, data_dir, RENAMED_EVENTS)))
    return misspellings.misspelt_names(misspellings.canonical_name_plays(complete))


def resolve_song_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every artist and track name with its plays and the most played name of the same song."""
    return identities.song_identities(curate(raw_history(spark, data_dir), extra=["track_uri"]))


def artist_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of artists on the graph of which artist listeners play next."""
    edges = sequences.artist_transitions(plays_with_account(spark, data_dir))
    edges_dir = posixpath.join(work_dir(spark, "transitions"), "edges")
    edges.write.mode("overwrite").parquet(edges_dir)
    ranks = graph.pagerank(spark.read.parquet(edges_dir), damping=0.85)
    return ranks.select(F.col("node").alias("artist_name"), "score")


def approx_distinct_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_artists(plays(spark, data_dir))


def approx_distinct_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_songs(plays(spark, data_dir))


def approx_distinct_artists_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_artists_per_account(plays_with_account(spark, data_dir))


def approx_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top_artists(plays(spark, data_dir), k=10)


def approx_median_play_length_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_median_play_length_by_artist(plays(spark, data_dir))


def local_hour_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and minutes per hour of each listener's own clock."""
    return local_time.local_hour_minutes(
        plays_with_account(spark, data_dir), read_table(spark, data_dir, LISTENERS), zone_table(spark)
    )


def _zones_values() -> str:
    return ", ".join(f"('{z}')" for z in region_zone_names())


LOCAL_HOUR_MINUTES_SQL = PLAYS_SQL + f"""
, zones(zone) AS (VALUES {_zones_values()}),
tz AS (SELECT l.account_id, CASE WHEN z.zone IS NOT NULL THEN l.time_zone ELSE 'UTC' END AS tz
       FROM listeners l LEFT JOIN zones z ON z.zone = l.time_zone),
x AS (SELECT p.ms_played, {SQL_WALL.replace('ts', 'p.ts')} AS t, coalesce(tz.tz, 'UTC') AS tz
      FROM plays p LEFT JOIN tz ON tz.account_id = p.account_id)
SELECT CAST(hour(timezone(tz, timezone('UTC', t))) AS INTEGER) AS hour, count(*) AS plays,
       {sql_minutes('sum(ms_played)', 0)} AS min_played
FROM x GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.artist_name_variants(plays(spark, data_dir))


def dedupe_repeated_plays(spark: SparkSession, data_dir: str, table: str = "history_deduped") -> DataFrame:
    """One row per distinct play record with its copies and first file, saved as a table."""
    deduped = history.dedupe_repeated_plays(raw_history(spark, data_dir))
    save_table(deduped, table, path=posixpath.join(work_dir(spark, "dedupe"), table))
    return spark.table(table)


DEDUPE_REPEATED_PLAYS_SQL = f"""
SELECT {', '.join(IDENTITY_COLUMNS)}, count(*) AS copies, min(file_id) AS first_file_id
FROM listen_events GROUP BY ALL
"""


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.ledger_reconciliation(read_table(spark, data_dir, EXPORT_FILES), raw_history(spark, data_dir))


LEDGER_RECONCILIATION_SQL = """
SELECT coalesce(l.file_id, h.file_id) AS file_id, l.file_id IS NOT NULL AS in_ledger,
       coalesce(h.n, 0) AS history_rows
FROM (SELECT DISTINCT file_id FROM export_files) l
FULL JOIN (SELECT file_id, count(*) AS n FROM listen_events GROUP BY file_id) h ON l.file_id = h.file_id
"""
