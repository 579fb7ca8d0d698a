"""A feed received as streams, session by session, and what is derived from it.

Messages of a session may arrive in any order and over many runs: a snapshot after its diffs, a late diff after the
books that it should have changed. So the streams only store what arrives, each row once. At the end of a run, the
sessions that received something are derived again from all of their rows, by the batch definitions. Their new
results replace the old ones, and the outcome depends neither on how the rows fell into batches nor on restarts.

Below its root, a feed keeps received rows and results as ``<name>/run=/batch=``. A run is
complete once its marker is written; one that stopped earlier is repeated under its old number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookdepth.sources.store import VersionedTable

RUN = T.StructField("run", T.LongType())
MARKER = T.StructType([RUN])
SESSIONS = T.StructType([T.StructField("session_id", T.LongType()), RUN])


class ReceivedFeed:
    """The received rows and derived results below ``root``; the same root continues an earlier run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.complete = VersionedTable(spark, f"{self.root}/_complete", MARKER)
        newest = self.complete.newest_before()
        self.run = 0 if newest is None else newest + 1
        self.listed: DataFrame | None = None

    def receive(self, stream: DataFrame, name: str, tables: Callable[[DataFrame], dict[str, DataFrame]]) -> None:
        """Store what is new in ``stream``, dealt to tables. A repeated batch replaces its own files."""
        def store(batch: DataFrame, batch_id: int) -> None:
            dealt = tables(batch)
            if len(dealt) > 1:  # otherwise it is read only once
                batch.persist()
            for table, rows in dealt.items():
                rows.write.mode("overwrite").parquet(f"{self.root}/{table}/run={self.run}/batch={batch_id}")
            batch.unpersist()

        (stream.writeStream.foreachBatch(store).option("checkpointLocation", f"{self.root}/_checkpoints/{name}")
         .trigger(availableNow=True).start().awaitTermination())

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """All rows of a table or output, with the number of the run that wrote them."""
        self.spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{self.root}/{table}/run=-1/batch=0")
        known = self.spark.read.schema(T.StructType([*schema.fields, RUN])).parquet(f"{self.root}/{table}")
        return known.select(*schema.fieldNames(), "run")

    def sessions(self, diffs: DataFrame, snapshots: DataFrame) -> DataFrame:
        """Each session with the last run in which it received something.

        The list is written once a run, when all is received. It is small beside the feed and the results, so Spark can
        broadcast it to them instead of shuffling their rows.
        """
        if self.listed is None:
            rows = diffs.select("session_id", "run").union(snapshots.select("session_id", "run"))
            table = VersionedTable(self.spark, f"{self.root}/_sessions", SESSIONS)
            table.write(rows.groupBy("session_id").agg(F.max("run").alias("run")), self.run)
            self.listed = table.read(self.run)
        return self.listed

    def derive(self, diffs: DataFrame, snapshots: DataFrame, outputs: Callable[[DataFrame, DataFrame], dict[str, DataFrame]]) -> None:
        """Derive the sessions of this run again; each output holds session_id."""
        fresh = self.sessions(diffs, snapshots).where(F.col("run") == self.run).select("session_id")
        if not fresh.isEmpty():
            for name, rows in outputs(*(x.join(fresh, "session_id", "left_semi").drop("run") for x in (diffs, snapshots))).items():
                rows.write.mode("overwrite").parquet(f"{self.root}/{name}/run={self.run}/batch=0")

    def current(self, output: str, schema: T.StructType, diffs: DataFrame, snapshots: DataFrame) -> DataFrame:
        """An output's rows, for each session those of its last run."""
        return self.read(output, schema).join(self.sessions(diffs, snapshots), ["session_id", "run"]).drop("run")

    def finish(self) -> None:
        self.complete.write(self.spark.createDataFrame([(self.run,)], MARKER), self.run)
