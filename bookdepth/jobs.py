"""Runnable jobs: each reads the tables below a folder and returns its result.

Every function takes ``(spark, root)``, where ``root`` holds the captured
tables as ``<root>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookdepth.operators import analytics as an
from bookdepth.operators import archive as ar
from bookdepth.operators import book as bk
from bookdepth.operators import eventtime as et
from bookdepth.operators import history as hi
from bookdepth.operators import serving as sv
from bookdepth.operators import imbalance as im
from bookdepth.operators import model as ml
from bookdepth.operators import monitoring as mo
from bookdepth.operators import patterns as pt
from bookdepth.operators import quality as qa
from bookdepth.operators import sequencing as sq
from bookdepth.operators import trading as tr
from bookdepth.operators import tuning as tu
from bookdepth.session import run_folder
from bookdepth.sources import feed, wire
from bookdepth.sources.store import VersionedTable, materialize
from bookdepth.sources.tables import read_table
from bookdepth.streaming.metric_job import LATEST


def windowed_imbalance(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's weighted imbalance per one-second window of the book log."""
    return im.windowed_imbalance(read_table(spark, root, "book_log"))


def latest_book_per_window(spark: SparkSession, root: str) -> DataFrame:
    """The winning logged book of each symbol and second, with the window's event count."""
    return im.latest_book_per_window(read_table(spark, root, "book_log"))


def weighted_depth(spark: SparkSession, root: str) -> DataFrame:
    """Depth-weighted bid and ask quantity of every valid logged book."""
    return im.weighted_depth(read_table(spark, root, "book_log"))


def imbalance_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Bid/ask imbalance of every valid logged book."""
    return im.imbalance_ratio(read_table(spark, root, "book_log"))


def parse_books(spark: SparkSession, root: str) -> DataFrame:
    """Logged books with number texts read as doubles and a validity flag."""
    return im.parse_books(read_table(spark, root, "book_log"))


def drop_malformed(spark: SparkSession, root: str) -> DataFrame:
    """Logged books whose every number text is valid."""
    return im.drop_malformed(read_table(spark, root, "book_log"))


# --- sequencing and books (depth_diffs + depth_snapshots) -------------------


def _feed(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "depth_diffs"), read_table(spark, root, "depth_snapshots")


def classify_diffs(spark: SparkSession, root: str) -> DataFrame:
    """Sequencing status of every captured diff against its session's snapshot."""
    return sq.classify_diffs(*_feed(spark, root))


def sequence_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The first sequence gap of each captured session."""
    return sq.sequence_gaps(*_feed(spark, root))


def align_warmup(spark: SparkSession, root: str) -> DataFrame:
    """Each session's warm-up against its snapshot and whether it became ready."""
    return sq.align_warmup(*_feed(spark, root))


def sync_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per session: status counts, books published and where its gap fell."""
    return sq.sync_sessions(*_feed(spark, root))


def seed_levels(spark: SparkSession, root: str) -> DataFrame:
    """Each snapshot's levels, one row per side and price text."""
    return bk.seed_levels(read_table(spark, root, "depth_snapshots"))


def book_levels(spark: SparkSession, root: str) -> DataFrame:
    """The final full-depth book of each session with a snapshot."""
    return bk.book_levels(*_feed(spark, root))


def top_levels(spark: SparkSession, root: str) -> DataFrame:
    """The best levels per side of each session's final book."""
    return bk.top_levels(*_feed(spark, root))


def book_events(spark: SparkSession, root: str) -> DataFrame:
    """The top-20 book published after every live applied or stale diff."""
    return bk.book_events(*_feed(spark, root))


def best_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Best bid and ask, and three levels per side, of every published book."""
    return bk.best_quotes(bk.book_events(*_feed(spark, root)))


def level_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """Each life of a price level in a session's book."""
    return bk.level_lifetimes(*_feed(spark, root))


def crossed_books(spark: SparkSession, root: str) -> DataFrame:
    """Published books whose best bid is at or above their best ask."""
    return bk.crossed_books(bk.published_books(*_feed(spark, root), view=bk.best_levels))


BOOK_AS_OF_DEFAULT_MS = 1791194400000  # 2026-10-05 10:00:00 UTC


def book_as_of(spark: SparkSession, root: str, at: int = BOOK_AS_OF_DEFAULT_MS) -> DataFrame:
    """Each symbol's published book as it stood at a given instant."""
    return bk.book_as_of(bk.book_events(*_feed(spark, root)), at)


# --- event time and lateness (book_log) -------------------------------------


def with_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Event timestamp and shared watermark of every valid logged book."""
    return et.with_event_time(read_table(spark, root, "book_log"))


def late_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid logged books a stream drops because their window had closed."""
    return et.late_events(read_table(spark, root, "book_log"))


def tumbling_windows(spark: SparkSession, root: str) -> DataFrame:
    """Windows a stream emits, with event counts and the offset that closes each."""
    return et.tumbling_windows(read_table(spark, root, "book_log"))


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and hour: valid events, late events and worst lateness."""
    return et.late_event_report(read_table(spark, root, "book_log"))


def csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """The history's CSV line of every per-second result."""
    return hi.csv_lines(im.windowed_imbalance(read_table(spark, root, "book_log")))


# --- history (history_lines) ------------------------------------------------


def _history(spark: SparkSession, root: str) -> DataFrame:
    return hi.parse_lines(read_table(spark, root, "history_lines"))


def read_history(spark: SparkSession, root: str, from_hour: str | None = None,
                 to_hour: str | None = None) -> DataFrame:
    """The hourly CSV history as a typed table, registered for SQL as imbalance_history."""
    history = hi.read_history(read_table(spark, root, "history_lines"), from_hour, to_hour)
    history.createOrReplaceTempView("imbalance_history")
    return history.drop("file_name", "line_no")


def history_stats(spark: SparkSession, root: str) -> DataFrame:
    """Hourly statistics of each symbol's stored imbalance history."""
    return hi.history_stats(_history(spark, root))


def history_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct history windows with their copy counts and conflicts."""
    return hi.history_dedup(_history(spark, root))


def history_folder_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """History lines stored in a folder other than their window's hour."""
    return hi.history_folder_mismatch(_history(spark, root))


def history_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and hour, how complete the stored per-second history is."""
    return hi.history_coverage(_history(spark, root))


def approx_imbalance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate hourly median, 90th and 99th percentile of the stored imbalance."""
    return hi.approx_imbalance_quantiles(_history(spark, root))


def gauge(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's display figures of every stored window."""
    return sv.gauge(_history(spark, root))


# --- serving (latest_dump, lookup_requests, viewer_sessions) ----------------

EXPIRY_AS_OF = "2026-10-05 11:00:00"


def lookup_latest(spark: SparkSession, root: str) -> DataFrame:
    """Every REST lookup answered from the latest-value store."""
    return sv.lookup_latest(read_table(spark, root, "lookup_requests"), read_table(spark, root, "latest_dump"))


def expire_latest(spark: SparkSession, root: str, as_of: str = EXPIRY_AS_OF, ttl_s: int = 3600) -> DataFrame:
    """Latest values younger than a time-to-live."""
    return sv.expire_latest(read_table(spark, root, "latest_dump"), sv.utc_ms(as_of), ttl_s)


def sample_latest(spark: SparkSession, root: str, until: str = sv.DEFAULT_UNTIL) -> DataFrame:
    """Each dashboard client's per-second value while connected."""
    return sv.sample_latest(read_table(spark, root, "viewer_sessions"), _history(spark, root), until)


def dashboard_feed(spark: SparkSession, root: str, until: str = sv.DEFAULT_UNTIL) -> DataFrame:
    """Each dashboard client's per-second value with its display figures."""
    return sv.dashboard_feed(read_table(spark, root, "viewer_sessions"), _history(spark, root), until)


def viewer_load(spark: SparkSession, root: str, until: str = sv.DEFAULT_UNTIL) -> DataFrame:
    """Dashboard clients, starts and client-seconds per symbol and hour."""
    return sv.viewer_load(read_table(spark, root, "viewer_sessions"), until)


def latest_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """The stored latest value of each symbol against the newest history window."""
    return sv.latest_reconcile(read_table(spark, root, "latest_dump"), _history(spark, root))


def upsert_latest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The latest-value store after merging the job's closed windows.

    ``store`` is the folder of the store's versions. Each run reads the newest and publishes the next one, complete
    before any reader sees it; a new store starts as the stored values of ``latest_dump``.
    """
    latest = VersionedTable(spark, store or run_folder(spark, "latest_store"), LATEST)
    if latest.newest_before() is None:
        latest.write(sv.store_entries(read_table(spark, root, "latest_dump")).select(*LATEST.fieldNames()), 0)
    version = latest.newest_before()
    results = et.closed_imbalance(read_table(spark, root, "book_log"))
    latest.write(sv.merge_latest(latest.read(version), sv.rendered(results)), version + 1)
    return latest.read(version + 1)


def latest_key_values(spark: SparkSession, root: str) -> DataFrame:
    """The store entries (plain key and five-field hash) of every latest value."""
    return sv.latest_key_values(upsert_latest(spark, root))


# --- raw feed and wire frames -----------------------------------------------


def read_diffs(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed raw depth diff messages in the diffs schema."""
    return feed.read_diffs(read_table(spark, root, "feed_messages"))


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed raw snapshot responses in the snapshots schema."""
    return feed.read_snapshots(read_table(spark, root, "feed_messages"))


def diff_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per captured diff: event time, entry counts and first bid entry."""
    return qa.diff_summary(read_table(spark, root, "depth_diffs"))


def encode_books(spark: SparkSession, root: str) -> DataFrame:
    """Every logged book as a keyed wire frame."""
    return wire.encode_books(read_table(spark, root, "book_log"))


def decode_books(spark: SparkSession, root: str) -> DataFrame:
    """Book events of the raw frames that decode."""
    return wire.decode_books(read_table(spark, root, "book_frames"))


def dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Unusable frames and logged books with the reason each was rejected, written to a table and read back."""
    rejected = qa.dead_letters(read_table(spark, root, "book_frames"), read_table(spark, root, "book_log"))
    return materialize(rejected, run_folder(spark, "dead_letters") + "/rejected")


# --- analysis ---------------------------------------------------------------


def _series(spark: SparkSession, root: str) -> DataFrame:
    return im.windowed_imbalance(read_table(spark, root, "book_log"))


def imbalance_sign_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive seconds with the same imbalance sign."""
    return an.imbalance_sign_runs(_series(spark, root))


def imbalance_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute bars of the per-second imbalance."""
    return an.imbalance_minute_bars(_series(spark, root))


def imbalance_ewma(spark: SparkSession, root: str, alpha: float = 0.2) -> DataFrame:
    """Exponentially smoothed per-second imbalance per symbol."""
    return an.imbalance_ewma(_series(spark, root), alpha)


def imbalance_correlation(spark: SparkSession, root: str, reference: str = an.REFERENCE_SYMBOL) -> DataFrame:
    """Correlation of each symbol's imbalance with a reference symbol's."""
    return an.imbalance_correlation(_series(spark, root), reference)


def window_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Best quotes, mid and spread of each window's winning book."""
    return an.window_quotes(read_table(spark, root, "book_log"))


def spread_profile(spark: SparkSession, root: str) -> DataFrame:
    """Hourly spread distribution of each symbol's winning books."""
    return an.spread_profile(read_table(spark, root, "book_log"))


def order_flow_imbalance(spark: SparkSession, root: str) -> DataFrame:
    """Order-flow imbalance at the best quotes per symbol and second."""
    return an.order_flow_imbalance(read_table(spark, root, "book_log"))


def book_depth_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean quantity at every level position per symbol and side."""
    return an.book_depth_profile(read_table(spark, root, "book_log"))


def imbalance_return_regression(spark: SparkSession, root: str) -> DataFrame:
    """How well one second's imbalance predicts the next second's mid return."""
    return an.imbalance_return_regression(read_table(spark, root, "book_log"))


# --- data quality -----------------------------------------------------------


def feed_quality_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly quality report of the captured depth feed."""
    return qa.feed_quality_hourly(*_feed(spark, root))


def snapshot_checks(spark: SparkSession, root: str) -> DataFrame:
    """Validation of every session snapshot."""
    return qa.snapshot_checks(read_table(spark, root, "depth_snapshots"))


def snapshot_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: update id and distinct prices per side."""
    return qa.snapshot_summary(read_table(spark, root, "depth_snapshots"))


def approx_distinct_levels(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct price levels touched per symbol and hour."""
    return qa.approx_distinct_levels(read_table(spark, root, "depth_diffs"))


def write_history_parquet(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The history rewritten as Parquet partitioned by hour and symbol, read back."""
    path = path or run_folder(spark, "history_parquet") + "/imbalance"
    hi.write_history_parquet(_history(spark, root), path)
    return spark.read.parquet(path).select(*hi.SIX, "dt_hour")


def imbalance_direction_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out predictions of a classifier of the next second's mid move."""
    return ml.imbalance_direction_model(read_table(spark, root, "book_log"))


def execution_cost(spark: SparkSession, root: str, amount: float = 5000) -> DataFrame:
    """What buying or selling for ``amount`` would have cost in every second."""
    return tr.execution_cost(read_table(spark, root, "book_log"), amount)


def imbalance_backtest(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Trades that follow imbalance beyond ``threshold``."""
    return tr.imbalance_backtest(read_table(spark, root, "book_log"), threshold)


def feed_outages(spark: SparkSession, root: str, min_gap: int = 10_000) -> DataFrame:
    """Stretches without a fresh book of a symbol."""
    return mo.feed_outages(*_feed(spark, root), min_gap)


def log_health(spark: SparkSession, root: str) -> DataFrame:
    """Volume, rejects, skew and delays of the published log per partition and minute."""
    return mo.log_health(read_table(spark, root, "book_frames"))


def book_archive(spark: SparkSession, root: str, interval_ms: int = ar.INTERVAL_MS) -> DataFrame:
    """Each session's full-depth book once a minute, written as a table and read back."""
    return materialize(ar.book_archive(*_feed(spark, root), interval_ms), run_folder(spark, "book_archive") + "/books")


def lateness_tradeoff(spark: SparkSession, root: str) -> DataFrame:
    """What each delay of the metric job would lose, and how late its results would come."""
    return tu.lateness_tradeoff(read_table(spark, root, "book_frames"))


def calibrate_weights(spark: SparkSession, root: str) -> DataFrame:
    """The depth weights that best explain the next second's price move."""
    return tu.calibrate_weights(read_table(spark, root, "training_books"))


def similar_moments(spark: SparkSession, root: str, length: int = 10, k: int = 5) -> DataFrame:
    """Past stretches of each symbol's history that are most like its latest one."""
    return pt.similar_moments(_history(spark, root), length, k)
