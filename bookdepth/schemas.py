"""Explicit schemas of every table the jobs read and write; nothing is inferred."""

from pyspark.sql import types as T

LEVEL = T.StructType([
    T.StructField("price", T.StringType()),
    T.StructField("quantity", T.StringType()),
])
SIDE = T.ArrayType(LEVEL)

PARSED_LEVEL = T.StructType([
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
])
PARSED_SIDE = T.ArrayType(PARSED_LEVEL)

DEPTH_DIFFS = T.StructType([
    T.StructField("arrival_seq", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("event_time", T.LongType()),
    T.StructField("first_update_id", T.LongType()),
    T.StructField("final_update_id", T.LongType()),
    T.StructField("bids", SIDE),
    T.StructField("asks", SIDE),
])

DEPTH_SNAPSHOTS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("last_update_id", T.LongType()),
    T.StructField("bids", SIDE),
    T.StructField("asks", SIDE),
])

FEED_MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("stream", T.StringType()),
    T.StructField("payload", T.StringType()),
])

BOOK_LOG = T.StructType([
    T.StructField("log_offset", T.LongType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("event_time", T.LongType()),
    T.StructField("last_update_id", T.LongType()),
    T.StructField("bids", SIDE),
    T.StructField("asks", SIDE),
])

BOOK_FRAMES = T.StructType([
    T.StructField("log_offset", T.LongType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_time", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

HISTORY_LINES = T.StructType([
    T.StructField("dt_hour", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

LOOKUP_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("symbol_text", T.StringType()),
])

VIEWER_SESSIONS = T.StructType([
    T.StructField("client_id", T.LongType()),
    T.StructField("symbol_text", T.StringType()),
    T.StructField("connected_at", T.TimestampType()),
    T.StructField("disconnected_at", T.TimestampType()),
])

LATEST_DUMP = T.StructType([
    T.StructField("store_key", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("value", T.StringType()),
])

# A book event as published on the log and consumed by the metric job.
BOOK_EVENT = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("event_time", T.LongType()),
    T.StructField("last_update_id", T.LongType()),
    T.StructField("bids", SIDE),
    T.StructField("asks", SIDE),
])

# One per-second imbalance result.
IMBALANCE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("window_start", T.LongType()),
    T.StructField("window_end", T.LongType()),
    T.StructField("imbalance", T.DoubleType()),
    T.StructField("weighted_bids", T.DoubleType()),
    T.StructField("weighted_asks", T.DoubleType()),
])

TABLES = {
    "depth_diffs": DEPTH_DIFFS,
    "depth_snapshots": DEPTH_SNAPSHOTS,
    "feed_messages": FEED_MESSAGES,
    "book_log": BOOK_LOG,
    "training_books": BOOK_LOG,
    "book_frames": BOOK_FRAMES,
    "history_lines": HISTORY_LINES,
    "lookup_requests": LOOKUP_REQUESTS,
    "viewer_sessions": VIEWER_SESSIONS,
    "latest_dump": LATEST_DUMP,
}
