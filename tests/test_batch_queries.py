"""Each batch job against an independent DuckDB statement of its result."""

import os

import pytest

from bags import diff, duckdb_bag, spark_bag
from conftest import data_root
from logstream.plans import events, events_sql, startup, startup_sql, words, words_sql

CASES = {
    "decode_startup_logs": (startup.decode_startup_logs, startup_sql.DECODE_STARTUP_LOGS_SQL),
    "startup_rejects": (startup.startup_rejects, startup_sql.STARTUP_REJECTS_SQL),
    "startup_distinct_records": (startup.startup_distinct_records, startup_sql.STARTUP_DISTINCT_RECORDS_SQL),
    "startup_load_rows": (startup.startup_load_rows, startup_sql.STARTUP_LOAD_ROWS_SQL),
    "route_channels": (startup.route_channels, startup_sql.ROUTE_CHANNELS_SQL),
    "appstore_logs": (startup.appstore_logs, startup_sql.APPSTORE_LOGS_SQL),
    "other_branch": (startup.other_branch, startup_sql.OTHER_BRANCH_SQL),
    "union_branches": (startup.union_branches, startup_sql.UNION_BRANCHES_SQL),
    "comap_channels": (startup.comap_channels, startup_sql.COMAP_CHANNELS_SQL),
    "branch_folders": (startup.branch_folders, startup_sql.BRANCH_FOLDERS_SQL),
    "channel_window_counts_table": (startup.channel_window_counts_table,
                                    startup_sql.CHANNEL_WINDOW_COUNTS_TABLE_SQL),
    "channel_counts_sql_batch": (startup.channel_counts_sql_batch, startup_sql.CHANNEL_COUNTS_SQL_BATCH_SQL),
    "channel_arrival_tumbling": (startup.channel_arrival_tumbling, startup_sql.CHANNEL_ARRIVAL_TUMBLING_SQL),
    "channel_arrival_sliding": (startup.channel_arrival_sliding, startup_sql.CHANNEL_ARRIVAL_SLIDING_SQL),
    "channel_event_sliding": (startup.channel_event_sliding, startup_sql.CHANNEL_EVENT_SLIDING_SQL),
    "device_sessions": (startup.device_sessions, startup_sql.DEVICE_SESSIONS_SQL),
    "channel_active_devices": (startup.channel_active_devices, startup_sql.CHANNEL_ACTIVE_DEVICES_SQL),
    "device_retention": (startup.device_retention, startup_sql.DEVICE_RETENTION_SQL),
    "channel_running_counts": (startup.channel_running_counts, startup_sql.CHANNEL_RUNNING_COUNTS_SQL),
    "channel_count_tumbling": (startup.channel_count_tumbling, startup_sql.CHANNEL_COUNT_TUMBLING_SQL),
    "channel_count_sliding": (startup.channel_count_sliding, startup_sql.CHANNEL_COUNT_SLIDING_SQL),
    "channel_latest_totals": (startup.channel_latest_totals, startup_sql.CHANNEL_LATEST_COUNTS_SQL),
    "parse_event_lines": (events.parse_event_lines, events_sql.PARSE_EVENT_LINES_SQL),
    "event_line_rejects": (events.event_line_rejects, events_sql.EVENT_LINE_REJECTS_SQL),
    "event_tumbling_counts": (events.event_tumbling_counts, events_sql.EVENT_TUMBLING_COUNTS_SQL),
    "event_sliding_counts": (events.event_sliding_counts, events_sql.EVENT_SLIDING_COUNTS_SQL),
    "event_sessions": (events.event_sessions, events_sql.EVENT_SESSIONS_SQL),
    "window_timestamp_sets": (events.window_timestamp_sets, events_sql.WINDOW_TIMESTAMP_SETS_SQL),
    "word_tokens": (words.word_tokens, words_sql.WORD_TOKENS_SQL),
    "word_counts": (words.word_counts, words_sql.WORD_COUNTS_SQL),
    "word_count_csv": (words.word_count_csv, words_sql.WORD_COUNTS_SQL),
    "word_count_text_export": (words.word_count_text_export, words_sql.WORD_COUNT_TEXT_EXPORT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    job, sql = CASES[name]
    got = spark_bag(job(spark, data_dir))
    want = duckdb_bag(data_dir, sql)
    assert got == want, diff(got, want)
