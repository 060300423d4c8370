"""The whole corpus pipeline on a small table with odd rows."""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from ragline.llm.packing import CAPACITY


def test_all_stages_on_odd_documents(spark, odd, tmp_path):
    """Nulls, repeated rows, and extra columns with names that the stages use themselves (their values are made up)."""
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    blank = docs.limit(2).withColumn("text", F.lit(None).cast("string")).withColumn("doc_id", F.lit(None).cast(docs.schema["doc_id"].dataType))
    numbers = docs.limit(1).withColumn("text", F.lit("12 34 -- 56")).withColumn("doc_id", F.lit(-1).cast(docs.schema["doc_id"].dataType))
    extra = {name: F.lit(f"own {name}") for name in ("row", "id", "group", "piece", "length")}
    docs.union(docs.limit(20)).union(blank).union(numbers).withColumns(extra).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{odd}/labels.parquet").write.parquet(str(tmp_path / "labels.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    text_of = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    kept = {r["doc_id"] for r in pieces}
    assert kept <= text_of.keys()  # texts that are null or have no letter went
    assert all(re.search(r"[^\W\d_]", text_of[i]) for i in kept)
    assert len({text_of[i] for i in kept}) == len(kept) > len(set(text_of.values())) / 3

    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for r in pieces:
        assert len(r["ids"]) == 4 * r["length"]
        of_doc[r["doc_id"]].append((r["start"], r["length"]))
        of_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    # A document's pieces and a sequence's pieces each lie without gaps, so no row was packed twice or lost.
    for parts in (*of_doc.values(), *of_sequence.values()):
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
    assert all(sum(length for _, length in parts) <= CAPACITY for parts in of_sequence.values())
    tokens = sum(r["length"] for r in pieces)
    assert len(of_sequence) <= -(-tokens // CAPACITY) + 1


def test_no_documents_give_no_sequences(spark, odd, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
