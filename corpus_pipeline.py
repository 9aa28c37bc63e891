"""From raw documents to packed training sequences, one stage after another.

Every stage reads what the one before it wrote. All but the last return the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm import jobs, mixing, outliers, packing, simhash, toxicity
from clinicflow.llm.common import prepare, with_place, word_count
from clinicflow.session import new_work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model finds toxic."""
    machine = jobs.fitted_toxicity(spark, sf_dir)
    return docs.where(toxicity.toxicity("text", machine) < 0.5)


def without_outliers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break the plain rules or lie far from the core of their source.

    The statistics are taken again when documents are filtered. Only the estimates travel, so no text
    is shuffled.
    """
    prepare(spark)
    bad = outliers.repeats_too_much("_stats")
    measured = docs.withColumn("_stats", outliers.statistics("text"))
    rows = measured.select("lang", "source", "_stats").where(~bad).checkpoint()
    estimates = outliers.fit(rows, "_stats", "lang", "source")
    judged = outliers.with_distance(measured.where(~bad), estimates, "_stats", "lang", "source", "_distance")
    near = F.coalesce(F.col("_distance") <= outliers.Settings().cutoff, F.lit(True))
    return judged.where(near).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the least id, of each group of near copies.

    Rows are told apart by their place, so of two rows with one id only near copies go.
    """
    placed = with_place(docs, "_place").withColumn("_id", F.struct(F.isnull("doc_id"), "doc_id", "_place"))
    found = simhash.near_duplicates(placed, "_id", "text", width=4, radius=4)
    copies = found.where("id <> component").select("id._place")
    return placed.join(copies, "_place", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by their source's weight; one that is taken n times stands n times.

    Rows are taken each on its own, also those whose ids are equal or missing.
    """
    placed = with_place(docs, "_place")
    # Rows with one id are ordered by what they hold, since places change when the same rows are written again.
    row = F.struct(F.xxhash64(*docs.columns).alias("content"), "_place")
    sizes = placed.select(row.alias("id"), "doc_id", "source", word_count("text").alias("size"))
    taken = mixing.mix(sizes, shuffle_by="doc_id").select("id._place", F.col("passes").cast("int").alias("_passes"))
    return (placed.join(taken.where("_passes > 0"), "_place")
            .withColumn("_pass", F.explode(F.sequence(F.lit(1), F.col("_passes")))).select(*docs.columns))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mix into sequences of 4096 tokens."""
    return packing.pack(docs, "doc_id", "text").withColumnRenamed("id", "doc_id")


STAGES = [("toxicity", without_toxic), ("quality rules", without_outliers), ("near copies", without_near_copies),
          ("source mix", mixed), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each from the Parquet files of the last."""
    prepare(spark)
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
