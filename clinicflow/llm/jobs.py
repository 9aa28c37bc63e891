"""Each corpus operation with its production parameters, over the standard tables.

Jobs take the session and the folder that holds ``<table>.parquet``, and return a digest of the
operation's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm import (filling, language_model, mixing, outliers, packing, search, sharding, simhash, toxicity,
                            url_rules, vectors)
from clinicflow.llm.common import crc_bucket, prepare, word_count

#: Host, path and verdict of the rules for pages.
PAGE_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block")]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, root, "documents"), "doc_id", "text", width=4, radius=4)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces packed into sequences of 4096 tokens."""
    return packing.pack(_table(spark, root, "documents"), "doc_id", "text").withColumnRenamed("id", "doc_id")


def fitted_toxicity(spark: SparkSession, root: str) -> toxicity.Machine:
    """The machine fitted on the labelled documents outside the held-out fold."""
    labels = _table(spark, root, "labels").where(crc_bucket("doc_id", 5) != 0)
    return toxicity.train(_table(spark, root, "documents"), labels, "doc_id", "text", "toxic")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; one in five is held out from learning."""
    score = toxicity.toxicity("text", fitted_toxicity(spark, root))
    return (_table(spark, root, "documents").select("doc_id", (crc_bucket("doc_id", 5) == 0).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document, and whether it keeps to the plain rules and near its source's core."""
    rows = (_table(spark, root, "documents").select("doc_id", "lang", "source", outliers.statistics("text").alias("stats"))
            .withColumn("base_failed", outliers.repeats_too_much("stats")).checkpoint())
    estimates = outliers.fit(rows.where("not base_failed"), "stats", "lang", "source")
    judged = outliers.with_distance(rows, estimates, "stats", "lang", "source", "distance")
    near = F.coalesce(F.col("distance") <= outliers.Settings().cutoff, F.lit(True))
    return judged.select("doc_id", *(f"stats.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
                         "base_failed", (~F.col("base_failed") & near).alias("kept"), "distance")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = _table(spark, root, "documents").select(F.col("doc_id").alias("id"), "source", word_count("text").alias("size"))
    return mixing.mix(docs).select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in one of 40 shards of equal row counts, copies together."""
    placed = sharding.assign(_table(spark, root, "documents"), "doc_id", "text", shards=40)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which rule decides on each page's URL, and how."""
    pages = _table(spark, root, "pages")
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return url_rules.judge(pages, "page_id", "url", rules).withColumnRenamed("id", "page_id")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    found = vectors.near_duplicates(_table(spark, root, "embeddings"), "vec_id", "embedding", "label", least_cosine=0.93)
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-likelihood of every document; one in seven is held out from learning."""
    docs = _table(spark, root, "documents")
    held_out = crc_bucket("doc_id", 7) == 2
    scored = language_model.score_texts(docs, "doc_id", "text", docs.where(~held_out)).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents most like each benchmark item, by ranked search for its terms."""
    found = search.rank(_table(spark, root, "documents"), "doc_id", "text", _table(spark, root, "benchmark"), "item_id", "text")
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def filled_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens, or a power of two, without padding."""
    found = filling.pack(_table(spark, root, "documents"), "doc_id", "text").withColumnRenamed("id", "doc_id")
    return found.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
