"""Lookups answered as they arrive with the value current at request time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookdepth.functions.text import symbol_key
from bookdepth.operators import history as hi
from bookdepth.operators import serving as sv
from bookdepth.session import run_folder
from bookdepth.sources.store import VersionedTable
from bookdepth.sources.tables import read_table, stream_table

ANSWER = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("imbalance", T.DoubleType()), T.StructField("weighted_bids", T.DoubleType()),
    T.StructField("weighted_asks", T.DoubleType()), T.StructField("window_start", T.LongType()),
    T.StructField("window_end", T.LongType()), T.StructField("error", T.StringType()),
])


def answer_lookups(requests: DataFrame, values: DataFrame) -> DataFrame:
    """Each request with the series value current at ``requested_at``, or the error text."""
    req = requests.withColumn("_sym", symbol_key(F.col("symbol_text")))
    at_ms = F.floor(F.unix_micros("requested_at") / 1000).cast("long")
    joined = sv.asof_join(req, values, at_ms)
    found = F.col("window_end").isNotNull()
    return joined.select(
        "request_id", F.when(found, F.col("_sym")).alias("symbol"),
        *[F.when(found, F.col(c)).alias(c) for c in
          ("imbalance", "weighted_bids", "weighted_asks", "window_start", "window_end")],
        F.when(~found, F.concat(F.lit("No data for "), F.col("symbol_text"))).alias("error"))


def lookup_stream(spark: SparkSession, root: str, out: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Lookups read as a stream, each answered from the history series as of its request time."""
    out = out or run_folder(spark, "lookup_stream") + "/answers"
    values = sv.series(hi.parse_lines(read_table(spark, root, "history_lines")))
    answers = VersionedTable(spark, out, ANSWER)

    def each(batch: DataFrame, batch_id: int) -> None:
        latest = batch.agg(F.max(F.unix_millis("requested_at"))).first()[0]
        if latest is None:
            return
        answers.write(answer_lookups(batch, values.where(F.col("window_end") <= latest)), batch_id)

    (stream_table(spark, root, "lookup_requests", max_files_per_trigger).writeStream.foreachBatch(each)
     .option("checkpointLocation", out + "_checkpoint").trigger(availableNow=True).start().awaitTermination())
    return spark.read.parquet(out).select(*ANSWER.fieldNames())
