"""Near-duplicate detection by SimHash fingerprints, compared exactly in tiles.

Every text gets a 64-bit fingerprint; texts whose fingerprints differ in at
most ``radius`` bits are linked. Equal fingerprints are merged first. The rest
are laid out in tiles by population count (number of set bits): two
fingerprints can't be closer than their population counts, so pairs of tiles
whose counts differ by more than the radius are never formed. Inside a pair of
tiles the same rule is applied to the counts of the four 16-bit quarters, then
exclusive-or and bit counts decide. A pair of tiles hands back at most one link per row
(a spanning forest of what it found), so groups of near copies don't multiply.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ragline.llm.components import components, connect
from ragline.llm.workers import prepare_workers
from ragline.session import cut_lineage

BITS = 64
#: Fingerprints per tile: a pair of tiles takes a few MB and about a second.
TILE_ROWS = 20_000
#: Shingle hashes unpacked to bits, and fingerprint pairs compared, at a time.
BLOCK_HASHES, BLOCK_PAIRS = 1 << 16, 1 << 21


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text as a signed 64-bit number; 0 for a text without words.

    Words are runs of anything but ASCII white space, after A-Z are lower-cased. A bit is
    set if it is set in over half the hashes of all shingles, repeats included.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in zip(starts[: len(words) - last].tolist(), ends[last:].tolist())),
        np.uint64,
        len(words) - last,
    )
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), BLOCK_HASHES):
        block = hashes[at : at + BLOCK_HASHES]
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, shingle_words: int = 4) -> Column:
    """``fingerprint`` of a text column."""

    @F.pandas_udf("long")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_batches(text)


def _quarters(prints: np.ndarray) -> np.ndarray:
    """Population counts of the four 16-bit quarters of each fingerprint."""
    return np.bitwise_count(prints.view(np.uint16).reshape(-1, 4)).astype(np.int16)


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) with left[i] and right[j] at most ``radius`` bits apart, block by block."""
    cells_l, of_l = np.unique(_quarters(left), axis=0, return_inverse=True)
    cells_r, of_r = np.unique(_quarters(right), axis=0, return_inverse=True)
    order_l, order_r = np.argsort(of_l, kind="stable"), np.argsort(of_r, kind="stable")
    edges_l = np.searchsorted(of_l[order_l], np.arange(len(cells_l) + 1))
    for k, cell in enumerate(cells_l):
        near = np.abs(cells_r - cell).sum(axis=1) <= radius
        j = order_r[near[of_r[order_r]]]
        rows = order_l[edges_l[k] : edges_l[k + 1]]
        step = max(1, BLOCK_PAIRS // max(1, len(j)))
        for at in range(0, len(rows) if len(j) else 0, step):
            i = rows[at : at + step]
            x, y = np.nonzero(np.bitwise_count(left[i, None] ^ right[j]) <= radius)
            if len(x):
                yield i[x], j[y]


def _link_tiles(radius: int):
    def of_pair(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node", ignore_index=True)
        prints, first = rows["fp"].to_numpy(np.int64).view(np.uint64), rows["first"].to_numpy(bool)
        second = ~first if not first.all() else first  # a tile against itself has one side
        a, b, root = np.flatnonzero(first), np.flatnonzero(second), np.arange(len(rows))
        for i, j in close_pairs(prints[a], prints[b], radius):
            connect(root, a[i], b[j])
        moved, nodes = np.flatnonzero(root != np.arange(len(rows))), rows["node"].to_numpy()
        return pd.DataFrame({"a": nodes[moved], "b": nodes[root[moved]]})

    return of_pair


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` holds distinct fingerprints ``fp`` and their ``node`` ids.
    """
    held = prints.withColumn("pop", F.bit_count("fp"))
    counts = {r["pop"]: r["count"] for r in held.groupBy("pop").count().collect()}
    tiles = F.array(*[F.lit(-(-counts.get(p, 0) // TILE_ROWS)) for p in range(BITS + 1)])
    # Tiles are (population count, part); a row joins the pairs of its own tile with each tile near enough.
    held = held.withColumn("tiles", tiles).withColumn(
        "own", F.struct("pop", F.pmod(F.xxhash64("fp"), F.element_at("tiles", F.col("pop") + 1)).cast("int").alias("part"))
    )
    others = F.expr(
        f"flatten(transform(sequence(greatest(pop - {radius}, 0), least(pop + {radius}, {BITS})),"
        " p -> transform(filter(sequence(0, tiles[p]), t -> t < tiles[p]), t -> struct(p AS pop, cast(t AS int) AS part))))"
    )
    pairs = held.select("fp", "node", "own", F.explode(others).alias("other")).select(
        "fp", "node", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        (F.col("own") <= F.col("other")).alias("first"),
    )
    return pairs.groupBy("low", "high").applyInPandas(_link_tiles(radius), "a long, b long")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Group texts that are linked, directly or over others, by fingerprints at most ``radius`` bits apart.

    Returns one row per row of ``docs``: id, fp (the fingerprint as a signed
    long) and component_id, the smallest id of the group. Null and empty texts
    have fingerprint 0 and are linked like any other. Rows without an id link nothing and
    get the component of their fingerprint, null if no row with an id has it.
    """
    prepare_workers(docs.sparkSession)
    prints = cut_lineage(
        docs.select(F.col(id_column).cast("long").alias("id"), fingerprint_column(F.col(text_column), shingle_words).alias("fp"))
    )
    nodes = cut_lineage(prints.groupBy("fp").agg(F.min("id").alias("node")))
    named = nodes.where("node IS NOT NULL")
    groups = components(near_links(named, radius))
    classes = nodes.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "fp").select("id", "fp", "component_id")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(docs).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
