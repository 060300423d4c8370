"""Corpus preparation: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder), where ``docs`` has the columns of the
documents table and ``folder`` holds the labels, and returns the rows that
stay. The last returns packed pieces. Stages are written and read again in between,
so a lost executor never costs more than one of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragline.llm.exact_dedup import exact_duplicates
from ragline.llm.language_id import LanguageDetector
from ragline.llm.packing import packed_sequences
from ragline.llm.simhash import near_duplicates
from ragline.llm.toxicity import TOXIC_FROM, ToxicityModel
from ragline.session import cut_lineage


def _one_of_each(docs: DataFrame, groups: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Keep one row of each group: the one with the smallest doc_id, or one without an id if none has any.

    Rows are told apart by a number of their own, since ids may repeat or be missing. ``groups`` takes
    the numbered texts (row, text) and returns each number (``id``) with its ``group``.
    """
    number = "row"
    while number in docs.columns:  # an extra column of the documents may have that name
        number += "_"
    rows = cut_lineage(docs.withColumn(number, F.monotonically_increasing_id()))
    named = groups(rows.select(F.col(number).alias("row"), "text")).join(rows.select(F.col(number).alias("id"), "doc_id"), "id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("id").alias("row")))
    kept = named.groupBy("group").agg(first.alias("first")).select(F.col("first.row").alias(number))
    return rows.join(kept, number, "left_semi").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those whose language can't be told."""
    return docs.where(LanguageDetector.fit(docs).detect(F.col("text"))["accepted"])


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than the threshold allows; null and empty texts are not toxic."""
    model = ToxicityModel.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(model.score(F.col("text")) < TOXIC_FROM)


def first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each exact text."""
    return _one_of_each(docs, lambda rows: exact_duplicates(rows, "row").select("id", F.col("keep_id").alias("group")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _one_of_each(docs, lambda rows: near_duplicates(rows, "row").select("id", F.col("component_id").alias("group")))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences; a null or empty text is its end id alone."""
    return packed_sequences(docs)


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("exact duplicates", first_copies),
    ("near duplicates", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
