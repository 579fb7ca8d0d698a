"""Streaming quarantine of log records that cannot be used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bookdepth.operators import quality as qa
from bookdepth.session import run_folder
from bookdepth.sources import wire
from bookdepth.sources.tables import stream_table

DEAD_LETTER = T.StructType([
    T.StructField("log_offset", T.LongType()), T.StructField("reason", T.StringType()),
    T.StructField("symbol", T.StringType()),
])


def dead_letter_stream(spark: SparkSession, root: str, out: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Rejected frames appended to a dead-letter table as they arrive, once each across restarts."""
    out = out or run_folder(spark, "dead_letter_stream") + "/dead_letters"
    rejected = qa.frame_dead_letters_of(wire.decoded_frames(stream_table(spark, root, "book_frames",
                                                                         max_files_per_trigger)))
    (rejected.writeStream.format("parquet").option("path", out).option("checkpointLocation", out + "_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(DEAD_LETTER).parquet(out)
