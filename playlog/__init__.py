"""playlog: Spark jobs for music listening histories.

Exports of a streaming service hold one JSON record per playback. This package
reads such exports, checks and cleans them into a ``plays`` table, keeps that
table up to date in batch and streaming jobs, and answers the questions people
ask about their listening: totals, top artists and songs, peak days, calendar
and platform patterns, sessions, streaks and more.

Everything is a function over Spark DataFrames built from Spark built-ins, so
Catalyst prunes columns, pushes filters into the Parquet scan and plans partial
aggregation before every shuffle.
"""

__version__ = "0.1.0"
