"""Near-duplicate vectors by product quantisation, without losing a link.

Vectors are scaled to length 1, so a cosine bound is a bound on distance. A
coarse quantiser puts each in an inverted list; its residual is coded in ``SUBSPACES`` bytes.
A vector probes every list that can hold one near enough: those on whose side of the bisecting
plane it lies, or within the allowed distance of it. There it is compared with what the members' codes stand for. A
coded vector stays a candidate if it is near enough once its own coding error is allowed for, so
nothing linked is lost; exact cosines in double precision then decide.

Equal vectors are merged first. The lists, one after the other, are cut into blocks of at most about ``TILE_ROWS`` vectors. A
tile compares two blocks, or one with itself, and hands back at most one row per vector. A vector is sent once to each block that it probes, however
many lists lie in it. Where lists prune little, the rows sent are the vectors times the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragline.llm.components import components, connect
from ragline.llm.workers import prepare_workers
from ragline.session import cut_lineage

LISTS, SUBSPACES, CODES = 64, 8, 64
#: Vectors that the quantisers are fitted on, about; drawn by a hash of the vector. All vectors are indexed.
TRAIN_ROWS = 10_000
#: Vectors in a block, and numbers in all its vectors: long vectors get smaller blocks.
TILE_ROWS, TILE_NUMBERS = 32_000, 1 << 21
#: Pairs that a task compares at a time.
BLOCK_PAIRS = 1 << 21


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def k_means(points: np.ndarray, k: int, rounds: int = 8, seed: int = 7) -> np.ndarray:
    """At most k centres of the points; centres that lose all points stay where they are."""
    rng = np.random.default_rng(seed)
    centres = points[rng.choice(len(points), min(k, len(points)), replace=False)].copy()
    for _ in range(rounds):
        own = nearest(points, centres)
        order = np.argsort(own, kind="stable")
        held, first = np.unique(own[order], return_index=True)
        centres[held] = np.add.reduceat(points[order], first, axis=0) / np.diff([*first, len(points)])[:, None]
    return centres


class Quantiser:
    """Coarse centres and, for each slice of the dimensions, codewords for residuals."""

    def __init__(self, sample: np.ndarray):
        self.centres = k_means(sample, LISTS)
        rest = sample - self.centres[nearest(sample, self.centres)]
        self.slices = [s for s in np.array_split(np.arange(sample.shape[1]), SUBSPACES) if len(s)]
        self.words = [k_means(rest[:, s], CODES) for s in self.slices]

    def code(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and distance between each vector and what its codes stand for."""
        own = nearest(vectors, self.centres)
        rest = vectors - self.centres[own]
        codes = np.stack([nearest(rest[:, s], w) for s, w in zip(self.slices, self.words)], axis=1).astype(np.uint8)
        stood = np.concatenate([w[codes[:, k]] for k, w in enumerate(self.words)], axis=1)
        return own, codes, np.sqrt(((rest - stood) ** 2).sum(axis=1))

    def probes(self, vectors: np.ndarray, own: np.ndarray, reach: float) -> np.ndarray:
        """Which lists (columns) can hold vectors within ``reach`` of each vector (rows)."""
        away = ((vectors[:, None, :] - self.centres) ** 2).sum(axis=2)
        apart = np.sqrt(((self.centres[own][:, None, :] - self.centres) ** 2).sum(axis=2))
        return away - away[np.arange(len(own)), own][:, None] <= 2 * reach * apart + 1e-9

    def decode(self, own: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """What lists and codes stand for."""
        return self.centres[own] + np.concatenate([w[codes[:, k]] for k, w in enumerate(self.words)], axis=1)


def units(vectors: pd.Series, dimensions: int) -> np.ndarray:
    """Vectors of length 1 in double precision; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), dimensions))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    out /= np.abs(out).max(axis=1, keepdims=True)  # squares of very large or small numbers would leave the range
    return out / np.sqrt((out**2).sum(axis=1, keepdims=True))


def sent_to_tiles(indexed: DataFrame, block_rows: int) -> DataFrame:
    """Each vector with its own block and, in turn, every block that it probes; ``low`` and ``high`` name the tile of the two.

    Vectors stand in the order of their lists, and each block is a stretch of ``block_rows`` of that order. Both vectors of a
    linked pair probe the other's list, so they meet in the tile of their blocks, and nowhere else.
    """
    counts = {r["list"]: r["count"] for r in indexed.groupBy("list").count().collect()}  # of at most LISTS lists
    held = [counts.get(i, 0) for i in range(LISTS)]
    starts = [sum(held[:i]) for i in range(LISTS)]
    blocks = [list(range(s // block_rows, (s + n - 1) // block_rows + 1)) if n else [] for s, n in zip(starts, held)]
    of_list = lambda values, which: F.element_at(F.array(*values), which + 1)
    place = of_list(map(F.lit, starts), F.col("list")) + F.pmod(F.xxhash64("node"), of_list(map(F.lit, held), F.col("list")))
    in_blocks = [F.array(*map(F.lit, b)).cast("array<int>") for b in blocks]
    reached = F.array_distinct(F.flatten(F.transform("probes", lambda i: of_list(in_blocks, i))))
    return indexed.withColumn("block", F.floor(place / block_rows).cast("int")).withColumn("other", F.explode(reached)).select(
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "v", "copies", "list", "codes", "error"
    )


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", least_cosine: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is at least ``least_cosine`` and group them.

    Returns one row per row of ``vectors``: id, n_links (other rows linked directly) and component_id (the
    smallest id reachable over links). Vectors that are null, empty, zero, or hold null or non-finite numbers link with
    nothing, and so do rows without an id; vectors of different lengths are never linked.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    # Single precision is kept where vectors are stored in it: half as much to send, and the same numbers.
    stored = vectors.schema[vector_column].dataType.simpleString()
    kind = stored if stored == "array<float>" else "array<double>"
    vector = F.col(vector_column).cast(kind)
    usable = (
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(vector, lambda x: x != 0)
        & F.col(id_column).isNotNull()
    )
    rows = cut_lineage(vectors.select(F.col(id_column).cast("long").alias("id"), F.when(usable, vector).alias("v")))
    nodes = cut_lineage(rows.where("v IS NOT NULL").groupBy("v").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")))
    size = nodes.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("v")).alias("dimensions")).first()
    alone = rows.where("v IS NULL").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if not size["n"]:
        return alone
    dimensions, reach = size["dimensions"], float(np.sqrt(2 - 2 * least_cosine)) + 1e-7
    draw = F.pmod(F.xxhash64("v"), F.lit(1_000_003)) < max(1.0, 1_000_003 * TRAIN_ROWS / size["n"])
    sample = nodes.where(draw).select("v").toPandas()["v"]
    shared = spark.sparkContext.broadcast(Quantiser(units(sample if len(sample) else nodes.limit(1).toPandas()["v"], dimensions)))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                points = units(batch["v"], dimensions)
                own, codes, error = shared.value.code(points)
                probed = shared.value.probes(points, own, reach)
                yield batch.assign(list=own, codes=[c.tobytes() for c in codes], error=error, probes=[np.flatnonzero(p) for p in probed])

    indexed = cut_lineage(nodes.mapInPandas(index, f"v {kind}, node long, copies long, list int, codes binary, error double, probes array<int>"))
    # Small tables are cut further, into about two tiles for each core.
    small = int(size["n"] / (4 * spark.sparkContext.defaultParallelism) ** 0.5)
    sent = sent_to_tiles(indexed, max(1, min(TILE_ROWS, TILE_NUMBERS // dimensions, small)))

    def tile(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node", ignore_index=True)
        block, copies = rows["block"].to_numpy(), rows["copies"].to_numpy()
        root, linked = np.arange(len(rows)), np.zeros(len(rows), np.int64)
        asked, members = np.flatnonzero(block == rows["low"][0]), np.flatnonzero(block == rows["high"][0])
        if len(asked) and len(members):
            x, lengths = units(rows["v"], dimensions), rows["v"].map(len).to_numpy()
            codes = np.frombuffer(b"".join(rows["codes"][members]), np.uint8).reshape(len(members), -1)
            stood = shared.value.decode(rows["list"].to_numpy()[members], codes)
            # |q - s| <= allowed, written as a bound on the product of q and s; products in single precision get some room.
            allowed = reach + rows["error"].to_numpy()[members]
            least = ((1 + (stood**2).sum(axis=1) - allowed**2) / 2 - 1e-6 - 3e-7 * dimensions).astype(np.float32)
            stood = np.ascontiguousarray(stood.T, np.float32)
            step = max(1, BLOCK_PAIRS // len(members))
            for at in range(0, len(asked), step):
                near = np.flatnonzero(x[asked[at : at + step]].astype(np.float32) @ stood >= least)
                for part in range(0, len(near), 1 << 16):
                    i, j = np.divmod(near[part : part + (1 << 16)], len(members))
                    a, b = asked[at + i], members[j]
                    apart = (lengths[a] == lengths[b]) & ((a < b) | (block[a] != block[b]))
                    a, b = a[apart], b[apart]
                    close = np.einsum("ij,ij->i", x[a], x[b]) >= least_cosine
                    a, b = a[close], b[close]
                    np.add.at(linked, a, copies[b])
                    np.add.at(linked, b, copies[a])
                    connect(root, a, b)
        found, ids = linked > 0, rows["node"].to_numpy()
        return pd.DataFrame({"a": ids[found], "b": ids[root[found]], "linked": linked[found]})

    found = cut_lineage(sent.groupBy("low", "high").applyInPandas(tile, "a long, b long, linked long"))
    linked = found.groupBy(F.col("a").alias("node")).agg(F.sum("linked").alias("linked"))
    classes = nodes.join(linked, "node", "left").join(components(found.select("a", "b")), "node", "left").select(
        "v", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    return rows.join(classes, "v").select("id", "n_links", "component_id").union(alone)


def near_duplicate_vector_report(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding; the smallest vec_id of a group is kept."""
    found = near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("kept", F.col("id") == F.col("component_id")).withColumnRenamed("id", "vec_id")
