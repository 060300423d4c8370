"""Packing documents into token sequences of a fixed length.

Documents become pieces of token ids, each followed by an end id; only pieces
longer than a sequence are cut. Pieces are then packed in groups of about
``GROUP_PIECES`` pieces, whatever their source or document: best fit gives
the first layout, and a local search improves it by moving a piece, or exchanging it for
one or two others, between bins that aren't full. Every step raises the sum of squared fills, which
empties the least full bins.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ragline.llm.workers import BATCH_ROWS, prepare_workers
from ragline.session import cut_lineage

CAPACITY = 2048
END_ID = 0
GROUP_PIECES = 10_000
#: Bytes of text that one task tokenises and packs: some ``GROUP_PIECES`` pieces of ordinary documents.
SHARE_BYTES = 16 << 20

#: How byte-level tokenizers of this family split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_ranks(tokenizer_json: str) -> dict[bytes, int]:
    """The vocabulary of a byte-level BPE tokenizer file: bytes of each ordinary token and its id.

    In such files each byte is written as one printable character: printable
    Latin-1 characters stand for themselves, the others are numbered from 256.
    """
    model = json.loads(tokenizer_json)["model"]
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if all(c in byte_of for c in token)}
    merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    if [model["vocab"]["".join(m)] for m in merges] != list(range(256, 256 + len(merges))):
        raise ValueError("the ids of this tokenizer don't follow the order of its merges")
    return {token: i for token, i in ranks.items() if len(token) == 1 or i < 256 + len(merges)}


_encodings: dict[str, tiktoken.Encoding] = {}


def _encoder(name: str, ranks: Callable[[], dict[bytes, int]]) -> tiktoken.Encoding:
    """One encoding per Python worker, kept between tasks."""
    if name not in _encodings:
        _encodings[name] = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks(), special_tokens={})
    return _encodings[name]


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; the first takes what is left over."""
    first = length % capacity or min(length, capacity)
    return [(0, first), *((at, capacity) for at in range(first, length, capacity))]


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    packed: bool = False,
) -> DataFrame:
    """Tokenise whole texts and cut those longer than ``capacity``.

    Returns (id, piece, start, length, ids): ids is binary, the piece's token
    ids as little-endian unsigned 32-bit numbers. A null text counts as empty and yields the
    end id alone. Strings of special tokens in a text are ordinary text. With ``packed``, each
    partition's pieces are also packed, which adds sequence_id and offset.
    """
    prepare_workers(docs.sparkSession)
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(byte_ranks(file.read()))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        encoding = _encoder(path, lambda: ranks.value)
        for batch in batches:
            rows = []
            for at, text in enumerate(batch.column("text").to_pylist()):
                ids = np.array([*encoding.encode_ordinary(text or ""), end_id], "<u4").tobytes()
                for k, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    rows.append((at, k, start, length, ids[4 * start : 4 * (start + length)]))
            if rows:
                at, piece, start, length, ids = zip(*rows)
                yield pa.table({
                    "id": batch.column("id").take(pa.array(at)), "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                    "length": pa.array(length, pa.int64()), "ids": pa.array(ids, pa.binary()),
                })

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = of_batches(batches)
        for table in pack_in_turn(tables, TaskContext.get().partitionId() << 32, capacity) if packed else tables:
            yield from table.to_batches(max_chunksize=BATCH_ROWS)

    schema = T.StructType([T.StructField("id", docs.schema[id_column].dataType), T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())])
    if packed:
        schema = schema.add("sequence_id", T.LongType()).add("offset", T.LongType())
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(pieces, schema)


class Bins:
    """Bins of one group, with an index from piece length to the bins that hold one and aren't full."""

    def __init__(self, capacity: int):
        self.capacity, self.items, self.fill = capacity, [], []
        self.holders: list[dict[int, int]] = [{} for _ in range(capacity + 1)]
        self.lengths = 0  # bit n: some bin that isn't full holds a piece of length n

    def index(self, b: int, by: int) -> None:
        """Count (by=1) or forget (by=-1) bin b's pieces; full bins are never counted."""
        if self.fill[b] == self.capacity:
            return
        for n, _ in self.items[b]:
            held = self.holders[n]
            held[b] = held.get(b, 0) + by
            if not held[b]:
                del held[b]
            self.lengths = self.lengths | 1 << n if held else self.lengths & ~(1 << n)

    def best_fit(self, lengths: np.ndarray) -> None:
        """Longest pieces first, each into the fullest bin that has room."""
        by_room: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        rooms = 0
        for k in np.argsort(-lengths, kind="stable").tolist():
            n = int(lengths[k])
            fit = rooms >> n
            room = n + (fit & -fit).bit_length() - 1 if fit else self.capacity
            if fit:
                b = by_room[room].pop()
                if not by_room[room]:
                    rooms &= ~(1 << room)
            else:
                b = len(self.items)
                self.items.append([])
                self.fill.append(0)
            self.items[b].append((n, k))
            self.fill[b] += n
            if room > n:
                by_room[room - n].append(b)
                rooms |= 1 << (room - n)

    def improve(self, b: int) -> bool:
        """Bring a longer piece into bin b for none, one or two of its own, if that raises the sum of squared fills."""
        own, room = self.items[b], self.capacity - self.fill[b]
        lengths = sorted({n for n, _ in own})
        twice = {n for n in lengths if sum(m == n for m, _ in own) > 1}
        pairs = [*combinations(lengths, 2), *((n, n) for n in twice)]
        best = None
        for out in [(), *((n,) for n in lengths), *pairs]:
            given = sum(out)
            reach = min(given + room, self.capacity)
            fit = self.lengths & ((1 << reach + 1) - 1)
            while fit and (n := fit.bit_length() - 1) > given and (best is None or n - given > best[0]):
                gain = n - given
                other = next((o for o in self.holders[n] if o != b and self.fill[o] < self.fill[b] + gain), None)
                if other is not None:
                    best = (gain, out, n, other)
                    break
                fit &= ~(1 << n)
            if best and best[0] == room:
                break
        if best is None:
            return False
        gain, out, n, other = best
        self.index(b, -1)
        self.index(other, -1)
        take = lambda bin_, size: bin_.pop(next(i for i, (m, _) in enumerate(bin_) if m == size))
        incoming, outgoing = take(self.items[other], n), [take(own, size) for size in out]
        own.append(incoming)
        self.items[other].extend(outgoing)
        self.fill[b] += gain
        self.fill[other] -= gain
        self.index(b, 1)
        self.index(other, 1)
        return True

    def search(self) -> None:
        """Improve the fullest bins first until no step is left or no fewer bins are possible."""
        least = -(-sum(self.fill) // self.capacity)
        for b in range(len(self.items)):
            self.index(b, 1)
        moved, used = True, sum(map(bool, self.fill))
        while moved and used > least:
            moved = False
            for b in sorted(range(len(self.items)), key=lambda b: -self.fill[b]):
                while 0 < self.fill[b] < self.capacity and self.improve(b):
                    moved = True
            used = sum(map(bool, self.fill))


def pack(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset in the bin of each piece."""
    bins = Bins(capacity)
    bins.best_fit(np.asarray(lengths))
    bins.search()
    bin_of, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for b, items in enumerate(bins.items):
        at = 0
        for n, k in items:
            bin_of[k], offset[k] = b, at
            at += n
    return bin_of, offset


def pack_in_turn(tables: Iterator[pa.Table], free: int = 0, capacity: int = CAPACITY) -> Iterator[pa.Table]:
    """Pack one partition's pieces as they come, numbering sequences from ``free``.

    The last group takes up to twice ``GROUP_PIECES``, so that none is small.
    """

    def of_group(rows: pa.Table) -> pa.Table:
        nonlocal free
        bin_of, offset = pack(rows.column("length").to_numpy(), capacity)
        numbers = free + bin_of
        free = int(numbers.max()) + 1
        return rows.append_column("sequence_id", pa.array(numbers)).append_column("offset", pa.array(offset))

    held: list[pa.Table] = []
    for table in tables:
        held.append(table)
        while sum(map(len, held)) >= 2 * GROUP_PIECES:
            rows = pa.concat_tables(held)
            yield of_group(rows[:GROUP_PIECES])
            held = [rows[GROUP_PIECES:]]
    if held:
        yield of_group(pa.concat_tables(held))


def pack_pieces(pieces: DataFrame, groups: int, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces of at most ``capacity`` tokens; other columns stay.

    ``pieces`` needs a length, and no column named group, sequence_id or offset. Rows that differ are dealt evenly to the groups.
    A sequence's pieces lie without gaps from offset 0.
    """

    def of_group(rows: pd.DataFrame) -> pd.DataFrame:
        bin_of, offset = pack(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=bin_of + (rows["group"].to_numpy(np.int64) << 32), offset=offset).drop(columns="group")

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    keyed = pieces.withColumn("group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
    return keyed.groupBy("group").applyInPandas(of_group, schema)


def packed_sequences(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """Tokenise and pack ``docs`` (doc_id, text; other columns are ignored).

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset, and the token ids themselves unless ``with_ids`` is false.
    An empty table gives no rows.
    """
    if with_ids:
        # Texts are dealt evenly to the tasks, which pack what they tokenise: ids are neither stored nor shuffled on the way.
        # In a fixed order, a task that has to run again packs as before.
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        dealt = docs.select("doc_id", "text").repartition(max(1, -(-size // SHARE_BYTES))).sortWithinPartitions("doc_id", "text")
        return token_pieces(dealt, tokenizer_path, capacity=capacity, packed=True).select(
            F.col("id").alias("doc_id"), "piece", "start", "length", "ids", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
    pieces = token_pieces(docs, tokenizer_path, capacity=capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    # Pieces are numbered, since a doc_id may repeat or be missing. Only numbers and lengths go to the tasks that pack.
    stored = cut_lineage(pieces.withColumnRenamed("id", "doc_id").withColumn("row", F.monotonically_increasing_id()))
    places = pack_pieces(stored.select("row", "length"), max(1, -(-stored.count() // GROUP_PIECES)), capacity)
    return stored.join(places.drop("length"), "row").drop("row")


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies among sequences of 2048 tokens, with a checksum of its ids."""
    return packed_sequences(spark.read.parquet(f"{folder}/documents.parquet"), with_ids=False)
