"""Exact duplicate detection by merging runs of text digests in a tree.

Each row's text becomes a digest. Rows start in as many runs as there are
shuffle partitions, whatever their text, so that a text with a third of all
rows is spread over every run. In each round the runs exchange rows in groups of ``FAN_IN``
and merge those of equal digest, keeping one identifier and a count; after
log(runs) rounds each digest is left in one run. A merged row therefore never
stands for more than ``FAN_IN`` rows of the round before. Results then travel
back down: once to each run that held the digest, then to the rows of that run.

Everything is DataFrame expressions; texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragline.session import cut_lineage

FAN_IN = 8

#: Columns that must all agree for two texts to count as equal: SHA-256, length in bytes and an unrelated 64-bit hash.
#: Each merge compares all three, so rows whose SHA-256 alone agrees stay apart.
SAME_TEXT = ("digest", "n_bytes", "check")


def text_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id and the columns of ``SAME_TEXT``; a null text counts as empty."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(
        F.col(id_column).alias("id"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.xxhash64(text).alias("check"),
    )


def merge_runs(runs: DataFrame, rounds: int) -> DataFrame:
    """Merge rows (run, SAME_TEXT, keep_id, copies) until each digest is in one run.

    In round r, digit r of the run number (in base ``FAN_IN``) is replaced by
    digit r of the digest's own number: runs that differ in that digit alone exchange rows.
    """
    own = F.pmod(F.col("check"), F.lit(FAN_IN**rounds))
    for r in range(rounds):
        weight = FAN_IN**r
        digit = lambda number: F.floor(number / weight) % FAN_IN
        moved = F.col("run") + (digit(own) - digit(F.col("run"))) * weight
        runs = (
            runs.withColumn("run", moved.cast("long"))
            .groupBy("run", *SAME_TEXT)
            .agg(F.min("keep_id").alias("keep_id"), F.sum("copies").alias("copies"))
        )
    return runs


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest") -> DataFrame:
    """Group rows with identical text.

    Returns one row per row of ``docs``: id, keep_id (the smallest or largest
    id of the group), group_size, kept (id equals keep_id) and digest (SHA-256, binary).
    Null texts equal empty ones. Rows without an id count in group_size and are
    not kept, unless no row of the group has an id: then keep_id is null and all
    are kept. Rows that repeat an id and its text share one fate.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    spark = docs.sparkSession
    # The tree keeps the smallest number; the largest id is the smallest bitwise complement (a negation could overflow).
    turned = (lambda c: F.bitwise_not(c)) if keep == "largest" else (lambda c: c)
    partitions, rounds = int(spark.conf.get("spark.sql.shuffle.partitions")), 1
    while FAN_IN**rounds < partitions:
        rounds += 1
    digests = cut_lineage(
        text_digests(docs, id_column, text_column).withColumn("run", F.floor(F.rand(7) * FAN_IN**rounds))
    )
    leaves = digests.groupBy("run", *SAME_TEXT).agg(
        F.min(turned(F.col("id"))).alias("keep_id"), F.count(F.lit(1)).alias("copies")
    )
    merged = merge_runs(leaves, rounds).drop("run")
    by_leaf = leaves.select("run", *SAME_TEXT).join(merged, [*SAME_TEXT])
    return digests.join(by_leaf, ["run", *SAME_TEXT]).select(
        "id",
        turned(F.col("keep_id")).alias("keep_id"),
        F.col("copies").alias("group_size"),
        F.col("id").eqNullSafe(turned(F.col("keep_id"))).alias("kept"),
        "digest",
    )


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's exact text; of each group the largest doc_id stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return exact_duplicates(docs, keep="largest").select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
