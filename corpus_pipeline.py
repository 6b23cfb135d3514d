"""Prepare a training corpus from a folder of tables, stage by stage.

Each stage takes the documents that the one before it left, and its result is
written as Parquet and read again.  A run that is given the folder of an earlier
one goes on after the last stage that was completed there.
All stages but the last return the columns of ``documents``; the last returns
the mix.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.llm import languages, leaks, lines, mixing, simhash
from shopmart.session import new_work_dir
from shopmart.sources import versions


def in_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters; label those that had no label, if there are labels to learn from."""
    model = languages.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Numbered names keep the columns apart from those that identification adds.
    numbered = {name: f"column_{k}" for k, name in enumerate(docs.columns)}
    own = docs.select("text", *[F.col(f"`{name}`").alias(number) for name, number in numbered.items()])
    judged = languages.identify_languages(own, model, list(numbered.values())).where(F.col("lang_pred") != languages.UNKNOWN)
    values = {name: F.col(number) for name, number in numbered.items()}
    values["lang"] = F.coalesce(numbered["lang"], "lang_pred")
    return judged.select(*[value.alias(name) for name, value in values.items()])


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut later copies of line runs; a document that consists of copies goes."""
    cut = lines.remove_repeated_lines(docs)
    return cut.where("not (n_removed > 0 and text = '')").select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=2)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return leaks.without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's share of the mix, repeating or cutting documents."""
    return mixing.mixed_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", in_known_language),
    ("repeated_lines", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("benchmark_leaks", without_benchmark_leaks),
    ("source_mix", mixed_to_weights),
]


def run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``, each stored as a version in ``folder``."""
    folder = folder or new_work_dir(spark, "corpus")
    done = versions.latest_version(spark, folder) or 0
    docs = versions.read_version(spark, folder, done) if done else spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES[done:], done + 1):
        versions.write_version(stage(spark, docs, data_dir), folder, number)
        docs = versions.read_version(spark, folder, number)
    return docs
