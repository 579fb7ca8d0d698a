"""The hot path: the latest-value store, lookups, dashboard samples and figures.

The store holds per symbol a plain key ``imbalance:<SYM>`` with the
imbalance text and a hash ``imbalance:detail:<SYM>`` with five text fields.
Lookups upper-case the typed symbol by full Unicode rules and read the hash.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookdepth.functions.rounding import fixed_exact, round_exact
from bookdepth.functions.text import fixed, symbol_key, utc_hour_of_ts, utc_instant, utc_time_of_day
from bookdepth.operators.history import complete_rows, last_written, series

PLAIN_PREFIX = "imbalance:"
DETAIL_PREFIX = "imbalance:detail:"
FIELDS = ["imbalance", "weighted_bids", "weighted_asks", "window_start", "window_end"]
DEFAULT_UNTIL = "2026-10-05 11:00:00"


def utc_ms(text: str) -> int:
    """Epoch milliseconds of a ``yyyy-MM-dd HH:mm:ss`` UTC time."""
    return int(datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc).timestamp() * 1000)


def store_entries(dump: DataFrame) -> DataFrame:
    """The detail hashes as one row per symbol (as written), a missing field null."""
    detail = dump.where(F.col("store_key").startswith(DETAIL_PREFIX) & F.col("field").isNotNull())
    return (detail.groupBy(F.substring(F.col("store_key"), len(DETAIL_PREFIX) + 1, 1 << 30).alias("symbol"))
            .agg(*[F.max(F.when(F.col("field") == f, F.col("value"))).alias(f) for f in FIELDS],
                 F.count(F.lit(1)).alias("_fields")))


def rendered(results: DataFrame) -> DataFrame:
    """Per-second results as the store holds them: 6 and 4 decimals, bounds as integer text."""
    return results.select(
        "symbol", fixed(F.col("imbalance"), 6).alias("imbalance"),
        fixed(F.col("weighted_bids"), 4).alias("weighted_bids"),
        fixed(F.col("weighted_asks"), 4).alias("weighted_asks"),
        F.col("window_start").cast("string").alias("window_start"),
        F.col("window_end").cast("string").alias("window_end"))


def merge_latest(current: DataFrame, new_rendered: DataFrame) -> DataFrame:
    """One entry per symbol: the greatest integer window_end wins; a new entry wins ties
    and beats an existing one whose window_end is null or not an integer."""
    both = (current.select("symbol", *FIELDS).withColumn("_new", F.lit(0))
            .unionByName(new_rendered.select("symbol", *FIELDS).withColumn("_new", F.lit(1))))
    end = F.when(F.col("window_end").rlike(r"^-?[0-9]+\z"), F.col("window_end").try_cast("long"))
    rank = F.struct(F.coalesce(end, F.lit(-(1 << 63))).alias("e"), end.isNotNull().alias("known"),
                    F.col("_new").alias("n"))
    return (both.groupBy("symbol").agg(F.max_by(F.struct(*FIELDS), rank).alias("v"))
            .select("symbol", "v.*"))


def upsert_latest(results: DataFrame, dump: DataFrame) -> DataFrame:
    return merge_latest(store_entries(dump), rendered(results))


def latest_key_values(latest: DataFrame) -> DataFrame:
    """The store entries of each latest row: one plain key and the five hash fields."""
    plain = latest.select(F.concat(F.lit(PLAIN_PREFIX), "symbol").alias("store_key"),
                          F.lit(None).cast("string").alias("field"), F.col("imbalance").alias("value"))
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in FIELDS])
    detail = (latest.select(F.concat(F.lit(DETAIL_PREFIX), "symbol").alias("store_key"),
                            F.explode(fields).alias("f"))
              .select("store_key", "f.field", "f.value"))
    return plain.unionByName(detail).where(F.col("value").isNotNull())


def expire_latest(dump: DataFrame, as_of_ms: int, ttl_s: int = 3600) -> DataFrame:
    """Store entries whose integer window_end is newer than ``as_of - ttl``."""
    end = F.when(F.col("window_end").rlike(r"^-?[0-9]+\z"), F.col("window_end").try_cast("long"))
    return (store_entries(dump).where(end > F.lit(as_of_ms - ttl_s * 1000))
            .select("symbol", *FIELDS))


def lookup_latest(requests: DataFrame, dump: DataFrame) -> DataFrame:
    """Each REST lookup answered from the stored hash of its upper-cased symbol.

    The store holds one row per traded symbol, so Spark broadcasts it after
    its size check and the requests never shuffle.
    """
    hashes = store_entries(dump)
    req = requests.withColumn("_sym", symbol_key(F.col("symbol_text")))
    joined = req.join(hashes, req["_sym"] == hashes["symbol"], "left")
    found = hashes["symbol"].isNotNull()

    def num(field: str, kind: str) -> Column:
        v = F.col(field).try_cast(kind)
        return F.when(found, F.when(F.col(field).isNull(), F.lit(0).cast(kind)).otherwise(v))

    return joined.select(
        "request_id", F.when(found, F.col("_sym")).alias("symbol"),
        num("imbalance", "double").alias("imbalance"),
        num("weighted_bids", "double").alias("weighted_bids"),
        num("weighted_asks", "double").alias("weighted_asks"),
        num("window_start", "long").alias("window_start"),
        num("window_end", "long").alias("window_end"),
        F.when(~found, F.concat(F.lit("No data for "), F.col("symbol_text"))).alias("error"))


def asof_join(left: DataFrame, values: DataFrame, time_ms: Column, bucket_ms: int = 60_000) -> DataFrame:
    """Left-joins each left row to the value of its symbol with the greatest ``window_end`` not after ``time_ms``.

    ``left`` has ``_sym``. Both sides are sorted together within a symbol's minute, where each left row
    takes the last value before it. A minute's first rows take the value carried over from the minutes
    before, of which there is one row each. So a value costs one row however long it stays current.
    """
    known = (values.where(F.col("symbol").isNotNull() & F.col("window_end").isNotNull())
             .select(F.col("symbol").alias("_sym"), F.col("window_end").alias("_t"), F.struct(*values.columns).alias("_value")))
    both = (left.select("_sym", time_ms.alias("_t"), F.struct(*left.columns).alias("_row"))
            .unionByName(known, allowMissingColumns=True)
            .withColumn("_bucket", F.floor(F.col("_t") / bucket_ms)))
    minutes = Window.partitionBy("_sym").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy("_sym", "_bucket")
               .agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col("_t"))).alias("_last"))
               .select("_sym", "_bucket", F.last("_last", ignorenulls=True).over(minutes).alias("_carried")))
    so_far = (Window.partitionBy("_sym", "_bucket").orderBy("_t", F.col("_row").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (both.withColumn("_value", F.last("_value", ignorenulls=True).over(so_far)).where(F.col("_row").isNotNull())
            .join(carried, ["_sym", "_bucket"], "left")
            .select("_row.*", F.coalesce("_value", "_carried").alias("_value")).select(*left.columns, "_value.*"))


def sample_latest(viewers: DataFrame, history: DataFrame, until: str = DEFAULT_UNTIL) -> DataFrame:
    """Per dashboard client, its symbol's latest value at each second it is connected."""
    until_ts = utc_instant(utc_ms(until))
    end = F.least(F.coalesce(F.col("disconnected_at"), until_ts), until_ts)
    ticks = (viewers.withColumn("_sym", symbol_key(F.col("symbol_text")))
             .withColumn("_end", end)
             .where(F.col("connected_at") < F.col("_end"))
             .withColumn("_n", F.ceil((F.unix_micros("_end") - F.unix_micros("connected_at")) / 1e6).cast("long"))
             .select("client_id", "_sym", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)).alias("k"),
                     "connected_at")
             .withColumn("tick", F.timestamp_micros(F.unix_micros("connected_at") + F.col("k") * 1000000))
             .drop("k", "connected_at"))
    # A tick at t sees values whose window_end <= t, so compare at millisecond
    # floor: window_end (ms) <= t (us) holds exactly when window_end <= floor(t / 1000).
    tick_ms = F.floor(F.unix_micros("tick") / 1000).cast("long")
    joined = asof_join(ticks, series(history), tick_ms)
    return (joined.where(F.col("symbol").isNotNull())
            .select("client_id", "tick", "symbol", "imbalance", "weighted_bids", "weighted_asks", "window_end"))


def gauge_figures(df: DataFrame) -> list[Column]:
    """The dashboard figures of a value: gauge percent, colour, 4-decimal texts, time of day."""
    imb = F.col("imbalance")
    return [round_exact((imb + 1) / 2 * 100, 1).alias("gauge_pct"),
            F.when((imb > 0) & ~F.isnan(imb), F.lit("green")).otherwise(F.lit("red")).alias("color"),
            fixed_exact(imb, 4).alias("imbalance_text"),
            fixed_exact(F.col("weighted_bids"), 4).alias("bids_text"),
            fixed_exact(F.col("weighted_asks"), 4).alias("asks_text"),
            utc_time_of_day(F.col("window_end")).alias("time_text")]


def gauge(history: DataFrame) -> DataFrame:
    """Display figures of each stored window (last written copy wins)."""
    rows = last_written(history, ["symbol", "window_start"])
    return rows.select("symbol", "window_start", *gauge_figures(rows))


def dashboard_feed(viewers: DataFrame, history: DataFrame, until: str = DEFAULT_UNTIL) -> DataFrame:
    """What each dashboard client is pushed every second, with the figures its page renders."""
    samples = sample_latest(viewers, history, until)
    return samples.select("client_id", "tick", "symbol", "window_end", *gauge_figures(samples))


def viewer_load(viewers: DataFrame, until: str = DEFAULT_UNTIL) -> DataFrame:
    """Per symbol and clock hour: clients connected, clients starting, client-seconds served."""
    until_ts = utc_instant(utc_ms(until))
    v = (viewers.withColumn("symbol", symbol_key(F.col("symbol_text")))
         .withColumn("_end", F.least(F.coalesce(F.col("disconnected_at"), until_ts), until_ts)))
    spans = v.where(F.col("_end") > F.col("connected_at"))
    hour_us = 3600 * 1000000
    first_h = F.floor(F.unix_micros("connected_at") / hour_us).cast("long")
    last_h = F.floor((F.unix_micros("_end") - 1) / hour_us).cast("long")
    per_hour = (spans.select("client_id", "symbol", "connected_at", "_end",
                             F.explode(F.sequence(first_h, last_h)).alias("h"))
                .withColumn("_hs", F.col("h") * hour_us)
                .withColumn("_overlap", (F.least(F.unix_micros("_end"), F.col("_hs") + hour_us)
                                         - F.greatest(F.unix_micros("connected_at"), F.col("_hs"))) / 1e6)
                .withColumn("hour", utc_hour_of_ts(F.timestamp_micros(F.col("_hs")))))
    groups = (per_hour.groupBy("symbol", "hour")
              .agg(F.count(F.lit(1)).alias("clients"), F.sum("_overlap").alias("client_seconds")))
    started = (v.groupBy("symbol", utc_hour_of_ts(F.col("connected_at")).alias("hour"))
               .agg(F.count(F.lit(1)).alias("started")))
    return (groups.join(started, ["symbol", "hour"], "left")
            .select("symbol", "hour", "clients", F.coalesce("started", F.lit(0)).cast("long").alias("started"),
                    "client_seconds"))


def latest_reconcile(dump: DataFrame, history: DataFrame) -> DataFrame:
    """Compares each symbol's stored latest value with the newest complete history window."""
    store = store_entries(dump).select(
        "symbol",
        F.when(F.col("window_end").rlike(r"^-?[0-9]+\z"), F.col("window_end").try_cast("long")).alias("store_window_end"),
        F.col("imbalance").try_cast("double").alias("store_imbalance"))
    order = F.struct("window_end", "dt_hour", "file_name", "line_no")
    newest = (complete_rows(history).groupBy("symbol")
              .agg(F.max_by(F.struct("window_end", "imbalance"), order).alias("h"))
              .select("symbol", F.col("h.window_end").alias("history_window_end"),
                      F.col("h.imbalance").alias("history_imbalance")))
    s_end, h_end = F.col("store_window_end"), F.col("history_window_end")
    in_store = F.col("_in_store")
    status = (F.when(~in_store, F.lit("missing_in_store"))
              .when(~F.col("_in_hist"), F.lit("missing_in_history"))
              .when(s_end.isNull() | (s_end < h_end), F.lit("store_behind"))
              .when(s_end > h_end, F.lit("store_ahead"))
              .otherwise(F.lit("same_window")))
    store = store.withColumn("_in_store", F.lit(True))
    newest = newest.withColumn("_in_hist", F.lit(True))
    both = store.join(newest, "symbol", "full_outer").fillna(False, ["_in_store", "_in_hist"])
    return both.select("symbol", "store_window_end", "history_window_end", "store_imbalance",
                       "history_imbalance", status.alias("status"))
