"""Reference SQL per query (DuckDB dialect, tables registered as views by name).

Tests run each statement next to its query and compare the results.
"""

from bookdepth.operators import (analytics_sql, book_sql, eventtime_sql, history_sql, imbalance_sql, rendering_sql,
                                 sequencing_sql, serving_sql)

REFERENCE_SQL = {
    "windowed_imbalance": imbalance_sql.WINDOWED_IMBALANCE_SQL,
    "latest_book_per_window": imbalance_sql.LATEST_BOOK_PER_WINDOW_SQL,
    "weighted_depth": imbalance_sql.WEIGHTED_DEPTH_SQL,
    "imbalance_ratio": imbalance_sql.IMBALANCE_RATIO_SQL,
    "classify_diffs": sequencing_sql.CLASSIFY_DIFFS_SQL,
    "sequence_gaps": sequencing_sql.SEQUENCE_GAPS_SQL,
    "align_warmup": sequencing_sql.ALIGN_WARMUP_SQL,
    "sync_sessions": sequencing_sql.SYNC_SESSIONS_SQL,
    "seed_levels": book_sql.SEED_LEVELS_SQL,
    "book_levels": book_sql.BOOK_LEVELS_SQL,
    "top_levels": book_sql.TOP_LEVELS_SQL,
    "book_events": book_sql.BOOK_EVENTS_SQL,
    "best_quotes": book_sql.BEST_QUOTES_SQL,
    "with_event_time": eventtime_sql.WITH_EVENT_TIME_SQL,
    "late_events": eventtime_sql.LATE_EVENTS_SQL,
    "tumbling_windows": eventtime_sql.TUMBLING_WINDOWS_SQL,
    "late_event_report": eventtime_sql.LATE_EVENT_REPORT_SQL,
    "diff_summary": history_sql.DIFF_SUMMARY_SQL,
    "snapshot_summary": history_sql.SNAPSHOT_SUMMARY_SQL,
    "read_history": history_sql.READ_HISTORY_SQL,
    "history_stats": history_sql.HISTORY_STATS_SQL,
    "history_coverage": history_sql.HISTORY_COVERAGE_SQL,
    "lookup_latest": history_sql.LOOKUP_LATEST_SQL,
    "window_quotes": analytics_sql.WINDOW_QUOTES_SQL,
    "imbalance_minute_bars": analytics_sql.IMBALANCE_MINUTE_BARS_SQL,
    "imbalance_sign_runs": analytics_sql.IMBALANCE_SIGN_RUNS_SQL,
    "imbalance_correlation": analytics_sql.IMBALANCE_CORRELATION_SQL,
    "imbalance_return_regression": analytics_sql.IMBALANCE_RETURN_REGRESSION_SQL,
    "book_depth_profile": analytics_sql.BOOK_DEPTH_PROFILE_SQL,
    "order_flow_imbalance": analytics_sql.ORDER_FLOW_IMBALANCE_SQL,
    "expire_latest": analytics_sql.EXPIRE_LATEST_SQL,
    "history_dedup": analytics_sql.HISTORY_DEDUP_SQL,
    "history_folder_mismatch": analytics_sql.HISTORY_FOLDER_MISMATCH_SQL,
    "crossed_books": analytics_sql.CROSSED_BOOKS_SQL,
    "book_as_of": analytics_sql.BOOK_AS_OF_SQL,
    "feed_imbalance_backfill": analytics_sql.FEED_IMBALANCE_BACKFILL_SQL,
    "read_book_log": analytics_sql.READ_BOOK_LOG_SQL,
    "write_history_parquet": analytics_sql.WRITE_HISTORY_PARQUET_SQL,
    "snapshot_checks": analytics_sql.SNAPSHOT_CHECKS_SQL,
    "feed_quality_hourly": analytics_sql.FEED_QUALITY_HOURLY_SQL,
    "stream_book_events": book_sql.BOOK_EVENTS_SQL,
    "gap_alert_stream": sequencing_sql.SEQUENCE_GAPS_SQL,
    "csv_lines": rendering_sql.CSV_LINES_SQL,
    "upsert_latest": rendering_sql.UPSERT_LATEST_SQL,
    "latest_key_values": rendering_sql.LATEST_KEY_VALUES_SQL,
    "parse_books": rendering_sql.PARSE_BOOKS_SQL,
    "drop_malformed": rendering_sql.DROP_MALFORMED_SQL,
    "latest_reconcile": serving_sql.LATEST_RECONCILE_SQL,
    "viewer_load": serving_sql.VIEWER_LOAD_SQL,
    "sample_latest": serving_sql.SAMPLE_LATEST_SQL,
    "lookup_stream": serving_sql.LOOKUP_STREAM_SQL,
    "level_lifetimes": serving_sql.LEVEL_LIFETIMES_SQL,
    "imbalance_ewma": serving_sql.IMBALANCE_EWMA_SQL,
}
