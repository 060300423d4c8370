"""Byte-level BPE encoding and decoding in two tiers.

A text is split by the tokenizer's pattern. A piece that is a whole token is
resolved by a minimal perfect hash over the vocabulary: one slot per token, one comparison to
confirm. Any other piece starts as linked single bytes, and a heap yields the pair with the
lowest rank to merge next. Each Python worker remembers the pieces that it
has resolved, up to ``REMEMBERED``.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ragline.llm.workers import prepare_workers

SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: Unicode white space, as \s of SPLIT has it.
_WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Cuts a text only where SPLIT always does, so that a whole word with its punctuation can be remembered.
WORDS = re.compile(f"[{_WHITE}]+(?![^{_WHITE}])| ?[^{_WHITE}]+|[{_WHITE}]+")

REMEMBERED = 700_000


def read_ranks(path: str) -> list[bytes]:
    """Tokens by rank, from a file with a base64 token and its rank on each line."""
    ranks = {}
    with open(path, "rb") as file:
        for line in file:
            if line.strip():
                token, rank = line.split()
                ranks[int(rank)] = base64.b64decode(token)
    return [ranks[i] for i in range(len(ranks))]


class PerfectHash:
    """A minimal perfect hash: n keys, n slots, found by hash and displace.

    Keys fall into small buckets. From the largest bucket on, each gets the
    first seed that sends all its keys to free slots.
    """

    def __init__(self, keys: list[bytes]):
        self.size, self.buckets = len(keys), max(1, len(keys) // 2)
        hashes = [xxhash.xxh3_64_intdigest(k) for k in keys]
        members: list[list[int]] = [[] for _ in range(self.buckets)]
        for i, h in enumerate(hashes):
            members[h % self.buckets].append(i)
        self.seeds, self.key_at = [0] * self.buckets, [-1] * self.size
        free: list[int] | None = None
        for b in sorted(range(self.buckets), key=lambda b: -len(members[b])):
            if not members[b]:
                break
            if len(members[b]) == 1:  # the rest take the free slots in order, named by negative seeds
                free = free if free is not None else [s for s, k in enumerate(self.key_at) if k < 0]
                slots, seed = [free.pop()], None
                seed = -1 - slots[0]
            else:
                seed = 0
                while True:
                    slots = [self._slot(hashes[i], seed) for i in members[b]]
                    if len({*slots}) == len(slots) and all(self.key_at[s] < 0 for s in slots):
                        break
                    seed += 1
            self.seeds[b] = seed
            for i, s in zip(members[b], slots):
                self.key_at[s] = i

    def _slot(self, hashed: int, seed: int) -> int:
        mixed = ((hashed ^ (seed * 0x9E3779B97F4A7C15)) * 0xD6E8FEB86659FD93) & 0xFFFFFFFFFFFFFFFF
        return (mixed >> 32) % self.size

    def find(self, key: bytes) -> int:
        """Number of the only key that ``key`` can be; the caller compares the two."""
        hashed = xxhash.xxh3_64_intdigest(key)
        seed = self.seeds[hashed % self.buckets]
        return self.key_at[-1 - seed if seed < 0 else self._slot(hashed, seed)]


class Encoder(dict):
    """Maps pieces of text to their ids; looks up or merges those it doesn't remember."""

    def __init__(self, tokens: list[bytes], whole: PerfectHash):
        self.tokens, self.whole = tokens, whole
        rank = {t: i for i, t in enumerate(tokens)}
        #: Single bytes have the ids below 256, so a piece's first ids are bytes too.
        self.of_byte = bytes(rank[bytes([b])] for b in range(256))
        #: Rank of each pair of ids that together make a token.
        self.merged = {}
        for token, i in rank.items():
            for at in range(1, len(token)):
                left, right = rank.get(token[:at]), rank.get(token[at:])
                if left is not None and right is not None:
                    self.merged[left, right] = i

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Merge neighbours, lowest rank first and leftmost among equals, until no pair is a token."""
        ids, rank_of = list(piece.translate(self.of_byte)), self.merged.get
        end = len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        # Rank of the pair that starts at each position; none if it isn't a token or the position is merged away.
        ranks = [*map(rank_of, zip(ids, ids[1:])), None]
        # A heap entry is rank and position of a pair in one number.
        bits = end.bit_length()
        place = (1 << bits) - 1
        heap = [m << bits | i for i, m in enumerate(ranks) if m is not None]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            m, i = entry >> bits, entry & place
            if ranks[i] != m:
                continue  # one of the two has been merged since
            j = after[i]
            ids[i], ids[j], ranks[i], ranks[j] = m, -1, None, None
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (n := rank_of((m, ids[k]))) is not None:
                    ranks[i] = n
                    heappush(heap, n << bits | i)
            if (h := before[i]) >= 0:
                ranks[h] = n = rank_of((ids[h], m))
                if n is not None:
                    heappush(heap, n << bits | h)
        return tuple([i for i in ids if i >= 0])

    def resolve(self, part: str) -> tuple[int, ...]:
        """Ids of one match of SPLIT."""
        if (ids := self.get(part)) is None:
            piece = part.encode("utf-8", "replace")
            i = self.whole.find(piece)
            ids = (i,) if self.tokens[i] == piece else self.merge(piece)
            if len(part) <= 64:
                self[part] = ids
        return ids

    def __missing__(self, text: str) -> tuple[int, ...]:
        parts = SPLIT.findall(text)
        if len(parts) == 1:
            return self.resolve(text)
        keep = len(text) <= 64 and all(map(self.__contains__, parts))  # else likely a rare word with a stop after it
        ids = tuple(chain.from_iterable(map(self.resolve, parts)))
        if keep:
            self[text] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        if len(self) > REMEMBERED:
            self.clear()
        return np.fromiter(chain.from_iterable(map(self.__getitem__, WORDS.findall(text))), np.int32)


_encoders: dict[str, Encoder] = {}


class Codec:
    """Encodes and decodes text columns by the ranks of one vocabulary file."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        prepare_workers(spark)
        self.path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        tokens = read_ranks(self.path)
        self.shared = spark.sparkContext.broadcast((tokens, PerfectHash(tokens)))

    def encode(self, text: Column) -> Column:
        """Token ids (array of int) of whole texts; a null text gives an empty array."""
        path, shared = self.path, self.shared

        @F.pandas_udf("array<int>")
        def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            if path not in _encoders:
                _encoders[path] = Encoder(*shared.value)
            for texts in batches:
                yield pd.Series([_encoders[path].encode(t or "") for t in texts], dtype=object)

        return of_batches(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that an array of token ids stands for; null for a null array."""
        shared = self.shared

        @F.pandas_udf("binary")
        def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            token = shared.value[0].__getitem__
            for rows in batches:
                yield pd.Series([None if r is None else b"".join(map(token, r.tolist())) for r in rows], dtype=object)

        return of_batches(ids)


def encoding_report(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document, decode the ids, and give digests of both."""
    codec = Codec(spark, ranks_path)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    encoded = docs.select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return encoded.select("doc_id", "ids", codec.decode(F.col("ids")).alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
