"""Jobs over a folder of corpus tables: each reads its table and applies one operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.llm import (
    clusters, divergence, exact, languages, leaks, lines, mixing, neighbours, personal, repeats, simhash, urls,
)

# Which pages a crawl may use: (host with its subdomains, path prefix, verdict).
PAGE_RULES = [
    ("org", "/", urls.ALLOW),
    ("example.org", "/es/", urls.BLOCK),
    ("example.org", "/en/1", urls.BLOCK),
    ("com", "/fr/", urls.ALLOW),
    ("com", "/de/", urls.BLOCK),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).drop("text_key")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for each text, ignoring ASCII case."""
    return exact.exact_duplicates(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones.

    Documents whose id has a CRC-32 of remainder 1 by 3 are held out, so that
    their labels measure the accuracy.
    """
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    docs = _table(spark, data_dir, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = languages.fit_languages(docs.where("not held_out"))
    return languages.identify_languages(docs, model, ["doc_id", "held_out"])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item they cover."""
    return leaks.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with later copies of repeated line runs cut out."""
    return lines.remove_repeated_lines(_table(spark, data_dir, "documents")).select("doc_id", "text", "n_chars", "n_removed")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by rules and by the links between addresses."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return urls.judge_pages(_table(spark, data_dir, "pages"), rules)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document."""
    return personal.personal_data(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur earlier, as a digest."""
    cut = repeats.without_repeats(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each embedding after ten rounds of k-means from eight vectors."""
    return clusters.cluster_vectors(_table(spark, data_dir, "embeddings"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the words of each source differ from those of others in its language, and by which terms."""
    return divergence.source_divergence(_table(spark, data_dir, "documents"))
