"""From raw documents to a training mix: five stages, each over all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdepth.llm import decontamination, importance, mixing, near_duplicates, secret_scan
from bookdepth.llm.common import read, stored


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents drawn by importance resampling towards trusted text."""
    drawn = importance.resample(docs, read(spark, root, "labels")).select(F.col("doc_id").alias("drawn")).distinct()
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["drawn"]), "left_semi")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    repeats = near_duplicates.group(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.find_leaks(docs, read(spark, root, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, their secrets masked."""
    clean = secret_scan.redacted(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated as the mix takes them, with the number of the copy (in place of an earlier mix's ``copy``)."""
    copies = mixing.mix(docs).where("copies > 0").groupBy(F.col("doc_id").alias("taken")).agg(F.max("copies").cast("int").alias("copies"))
    return (docs.join(copies, docs["doc_id"].eqNullSafe(copies["taken"]))
            .select(*[docs[c] for c in docs.columns if c != "copy"], F.explode(F.sequence(F.lit(1), copies["copies"])).alias("copy")))


STAGES = [
    ("quality classifier", keep_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", mask_secrets),
    ("mixing sources", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; each result is written once and read by the next stage."""
    docs = read(spark, root, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, root), f"stage-{k}")
    return docs
