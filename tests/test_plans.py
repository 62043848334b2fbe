"""Physical plans have the shape large inputs need."""

from __future__ import annotations

from playlog.operators import reports
from playlog.plans.common import plays


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_needs_no_shuffle_and_pushes_filters(spark, small_dir):
    text = plan(plays(spark, small_dir))
    assert "Exchange" not in text
    assert "PushedFilters: [IsNotNull(master_metadata_album_album_name)" in text


def test_report_reads_only_needed_columns(spark, small_dir):
    text = plan(reports.top_artists_by_time(plays(spark, small_dir)))
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "ms_played" in schema and "conn_country" not in schema and "track_uri" not in schema


def test_top_k_uses_partial_aggregation_and_top_k(spark, small_dir):
    text = plan(reports.top_artists_by_plays(plays(spark, small_dir)))
    assert "TakeOrderedAndProject" in text
    assert text.count("HashAggregate") >= 2


def _executed(df) -> str:
    """The final physical plan after adaptive execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def _windows(text: str) -> list[tuple[str, str]]:
    """(partition keys, order keys) of every Window operator in a plan."""
    import re

    found = []
    for line in text.split("\n"):
        if "Window [" in line:
            m = re.search(r"\], \[([^\]]*)\], \[([^\]]*)\]\s*$", line)
            if m:
                found.append((m.group(1), m.group(2)))
    return found


def test_ordered_windows_never_span_a_whole_account(spark, small_dir):
    from playlog.operators import sequences
    from playlog.plans.common import plays_with_account

    p = plays_with_account(spark, small_dir)
    for df in (sequences.listening_sessions(p), sequences.artist_transitions(p)):
        windows = _windows(_executed(df))
        assert windows
        for partition, order in windows:
            if "_t#" in order:
                assert "_b#" in partition, (partition, order)
            else:
                assert order.startswith("_b#"), (partition, order)


def test_yearly_summary_reads_once_without_join(spark, small_dir):
    from playlog.operators import listeners
    from playlog.plans.common import plays_with_account

    text = _executed(listeners.yearly_listener_summary(plays_with_account(spark, small_dir)))
    assert text.count("FileScan parquet") == 1
    assert "Join" not in text


def test_unique_song_counts_read_once(spark, small_dir):
    text = _executed(reports.unique_song_counts(plays(spark, small_dir)))
    assert text.count("FileScan parquet") == 1


def test_per_group_top_k_limits_before_the_shuffle(spark, small_dir):
    from playlog.operators import listeners
    from playlog.plans.common import plays_with_account

    p = plays_with_account(spark, small_dir)
    for df in (listeners.per_account_top_artists(p), listeners.top_artists_per_year(p)):
        text = df._jdf.queryExecution().executedPlan().toString()
        assert text.count("WindowGroupLimit") >= 2


def test_sessions_read_once_without_join(spark, small_dir):
    from playlog.operators import sequences
    from playlog.plans.common import plays_with_account

    text = _executed(sequences.listening_sessions(plays_with_account(spark, small_dir)))
    assert text.count("FileScan parquet") == 1
    assert "Join" not in text
