"""Column names, types and constants of the export and of the ``plays`` table."""

from __future__ import annotations

from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

# The 17 fields of one export record, in the order the export writes them.
EXPORT_FIELDS: list[tuple[str, str]] = [
    ("ts", "string"),
    ("platform", "string"),
    ("ms_played", "bigint"),
    ("conn_country", "string"),
    ("master_metadata_track_name", "string"),
    ("master_metadata_album_artist_name", "string"),
    ("master_metadata_album_album_name", "string"),
    ("track_uri", "string"),
    ("episode_name", "string"),
    ("episode_show_name", "string"),
    ("reason_start", "string"),
    ("reason_end", "string"),
    ("shuffle", "boolean"),
    ("skipped", "boolean"),
    ("offline", "boolean"),
    ("offline_timestamp", "bigint"),
    ("incognito_mode", "boolean"),
]

_SPARK_TYPES = {"string": StringType(), "bigint": LongType(), "boolean": BooleanType()}

EXPORT_SCHEMA = StructType([StructField(n, _SPARK_TYPES[t], True) for n, t in EXPORT_FIELDS])
EXPORT_COLUMNS = [n for n, _ in EXPORT_FIELDS]

# The loaded raw history: export fields plus the account and file they came from.
HISTORY_COLUMNS = ["ts", "account_id", "file_id"] + EXPORT_COLUMNS[1:]
HISTORY_SCHEMA = StructType(
    [EXPORT_SCHEMA["ts"], StructField("account_id", LongType(), True), StructField("file_id", LongType(), True)]
    + [EXPORT_SCHEMA[c] for c in EXPORT_COLUMNS[1:]]
)

# A play record is identified by its account and every export field.
IDENTITY_COLUMNS = ["account_id"] + EXPORT_COLUMNS

# Short names for the three metadata columns.
RENAMES = {
    "master_metadata_album_album_name": "album_name",
    "master_metadata_album_artist_name": "artist_name",
    "master_metadata_track_name": "track_name",
}
NAME_COLUMNS = ["album_name", "artist_name", "track_name"]

# The ten raw columns kept in ``plays``, in stored order.
PLAY_COLUMNS = [
    "album_name", "artist_name", "track_name", "ms_played", "platform",
    "reason_end", "reason_start", "shuffle", "skipped", "ts",
]
# The seven calendar columns derived from ``ts``.
CALENDAR_COLUMNS = ["date", "year", "month", "day", "month_num", "day_num", "hour"]
PLAYS_COLUMNS = PLAY_COLUMNS + CALENDAR_COLUMNS

# Platform normalization: first case-insensitive substring that matches wins;
# anything else becomes NULL.
PLATFORM_RULES: list[tuple[str, str]] = [("windows", "Windows"), ("android", "Android")]

# Accepted ``ts`` text: ISO-8601 UTC date-time with 'T' or a space, optional
# fraction of a second, optional 'Z' or '+00:00'.
TS_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|\+00:00)?$"
# The same text with the date-time part as the one group and the UTC marker outside it.
TS_LOCAL_PART = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|\+00:00)?$"

# Table file names inside a data folder.
LISTEN_EVENTS = "listen_events"
EXPORT_FILES = "export_files"
LANDED_EXPORTS = "landed_exports"
LISTENERS = "listeners"
RENAMED_EVENTS = "renamed_events"
