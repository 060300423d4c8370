"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragline.session import cut_lineage


def connect(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of the linked positions a[i] and b[i]; root[i] is the smallest position in i's set."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def _stars(links: DataFrame, smaller: bool) -> DataFrame:
    """One half-round: point each node's neighbours (only smaller ones, or only larger ones) at its smallest neighbour.

    ``links`` holds (a, b) with a > b. The smallest neighbour is a grouped
    minimum and is joined back, so a node with very many links is no single task's work.
    """
    ways = links if smaller else links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = ways.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    near = ways.join(least, "a")
    if smaller:
        moved = near.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    else:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node can reach.

    ``links`` holds pairs (a, b) of long ids, in any order and with repeats; a
    pair with a null or with the same id twice links nothing. Returns (node,
    component) for every node that isn't the smallest of its own component.
    Alternates large-star and small-star rounds, which takes about log(n)
    rounds; each round's links are written to the shared folder.
    """
    links = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = _state(links)
    while before[0]:
        links = cut_lineage(_stars(cut_lineage(_stars(links, smaller=False)), smaller=True))
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
