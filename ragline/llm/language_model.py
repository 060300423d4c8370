"""Language-model scores from a Bloom filter that holds quantised n-gram counts.

Words and word pairs are counted over the whole corpus. A count is kept as a level on
a logarithmic scale, and the filter holds one entry for each level up to it, so that probing level after level gives the
count back, to within half a step. The probability of a word mixes its count after the word before with its count anywhere.

The filter holds every n-gram, so it grows with the corpus and no machine holds all of it. N-grams are dealt into
parts by their hash. Each batch of texts sends its distinct n-grams to their parts, once, with its counts; a task adds up
one part, fills that part's filter and sends each batch the levels of its n-grams, and the exact counts of its words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragline.llm.workers import prepare_workers
from ragline.session import cut_lineage

#: Each level's counts are this many times those of the level below.
STEP = 1.5
PROBES, BITS_PER_ENTRY, SEGMENT_BITS = 6, 10, 1 << 20
#: How much the word before counts, in each of the models that a text's probability averages. Ordinary texts follow
#: the first, texts that repeat others the last, and the average costs a text at most the log of their number.
PAIR_WEIGHTS = (0.0, 0.1, 0.5)

_END, _START = np.uint64(1), np.uint64(3)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_keys(text: str | None) -> np.ndarray:
    """A 64-bit odd number for each word, A-Z lower-cased, and one for the end of the text."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    keys = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return np.append(keys | np.uint64(1), _END)


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """An even number for each word with the one before it."""
    mixed = (before * _MIX) ^ (words + (before >> np.uint64(29)))
    return (mixed ^ (mixed >> np.uint64(32))) * _MIX & ~np.uint64(1)


def pack(values: np.ndarray) -> bytes:
    """Numbers as bytes, all lowest bytes first: the high bytes of small numbers are then runs of zeros, which compress."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack(packed: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


@dataclass
class Batch:
    """The words of a batch of texts: distinct keys, and for each token the position of its key."""

    kinds: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray  # tokens of each text, at least one

    @classmethod
    def of_texts(cls, texts: list[np.ndarray]) -> Batch:
        kinds, tokens, uses = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
        order = np.argsort(-uses)  # frequent words get small numbers
        place = np.empty(len(kinds), np.uint32)
        place[order] = np.arange(len(kinds), dtype=np.uint32)
        return cls(kinds[order], place[tokens], np.array([len(t) for t in texts], np.uint32))

    @classmethod
    def of_row(cls, row) -> Batch:
        return cls(unpack(row.kinds, np.uint64), unpack(zlib.decompress(row.tokens), np.uint32), unpack(row.lengths, np.uint32))

    def columns(self) -> dict[str, bytes]:
        return {"kinds": pack(self.kinds), "tokens": zlib.compress(pack(self.tokens), 1), "lengths": pack(self.lengths)}

    @property
    def first(self) -> np.ndarray:
        """Position of each text's first token."""
        return np.cumsum(self.lengths, dtype=np.int64) - self.lengths

    def grams(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys of the distinct words, then of the distinct pairs; their sorting order; and for each token the number of its pair."""
        n = len(self.kinds)
        before = np.concatenate(([0], self.tokens[:-1])).astype(np.int64)
        before[self.first] = n
        pairs, of_pair = np.unique(before * n + self.tokens, return_inverse=True)
        keys = np.concatenate((self.kinds, pair_keys(np.append(self.kinds, _START)[pairs // n], self.kinds[pairs % n])))
        return keys, np.argsort(keys, kind="stable"), of_pair


def _places(keys: np.ndarray, levels: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Segment of each key, and the bits (one row per probe) of its entry for a level there."""
    segment = ((keys * _MIX) >> np.uint64(20)) % np.uint64(segments)
    one = (keys ^ (levels.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))) * _MIX
    one ^= one >> np.uint64(31)
    other = (one * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(17) | np.uint64(1)
    probe = np.arange(PROBES, dtype=np.uint64)[:, None]
    return segment, ((one >> np.uint64(7)) + probe * other) % np.uint64(SEGMENT_BITS)


def levels_of(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(counts) / np.log(STEP) + 1e-9).astype(np.int64)


@dataclass
class CountFilter:
    """Segments of a Bloom filter over (n-gram, level)."""

    bits: np.ndarray  # one row of bytes per segment

    @classmethod
    def of_counts(cls, keys: np.ndarray, counts: np.ndarray) -> CountFilter:
        """A filter with as many segments as its entries need."""
        top = levels_of(counts)
        segments = max(1, -(-int(top.sum()) * BITS_PER_ENTRY // SEGMENT_BITS))
        held = np.zeros((segments, SEGMENT_BITS), bool)
        level = 1
        while len(keys):
            segment, bit = _places(keys, np.full(len(keys), level), segments)
            for row in bit:
                held[segment, row] = True
            keys, top, level = keys[top > level], top[top > level], level + 1
        return cls(np.packbits(held, axis=1, bitorder="little"))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key's count; 0 if it isn't held. Probes level by level while entries are found."""
        level, left = np.zeros(len(keys), np.uint8), np.arange(len(keys))
        while len(left):
            segment, bit = _places(keys[left], level[left] + np.uint8(1), len(self.bits))
            held = np.ones(len(left), bool)
            for row in bit:
                held &= (self.bits[segment, row >> np.uint64(3)] >> (row & np.uint64(7)).astype(np.uint8)) & 1 == 1
            left = left[held]
            level[left] += 1
        return level


def count_at(levels: np.ndarray) -> np.ndarray:
    """About how often an n-gram of each level was counted."""
    return np.where(levels > 1, STEP ** (levels - 0.5), levels)


def _read_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        if len(rows):
            words = Batch.of_texts([word_keys(t) for t in rows["text"]]).columns()
            marks = {c: rows[c].to_numpy(bool).tobytes() for c in ("trains", "scored")}
            yield pd.DataFrame([{"ids": rows["id"].to_numpy(object), "asks": rows["scored"].any(), **marks, **words}])


def _send_grams(parts: int):
    """Rows (part, batch, asks, keys, counts): a batch's n-grams in each part, and their uses in its training texts."""
    bounds = np.array([-(-(i << 64) // parts) for i in range(1, parts)], np.uint64)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for row in rows.itertuples():
                batch = Batch.of_row(row)
                keys, order, of_pair = batch.grams()
                trains = np.repeat(np.frombuffer(row.trains, bool), batch.lengths)
                n = len(batch.kinds)
                uses = np.concatenate((np.bincount(batch.tokens[trains], minlength=n), np.bincount(of_pair[trains], minlength=len(keys) - n)))
                keys, uses = keys[order], uses[order].astype(np.uint32)
                edges = [0, *np.searchsorted(keys, bounds), len(keys)]
                sent = [
                    (part, row.batch, row.asks, pack(np.diff(keys[a:b], prepend=np.uint64(0))), pack(uses[a:b]))
                    for part, (a, b) in enumerate(zip(edges, edges[1:]))
                    if a < b
                ]
                yield pd.DataFrame(sent, columns=["part", "batch", "asks", "keys", "counts"])

    return send


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    """Add up one part, fill its filter, and look up what each batch asked for. One more row, without a batch, has the part's totals."""
    sent = [np.cumsum(unpack(k, np.uint64), dtype=np.uint64) for k in rows["keys"]]
    ends = np.cumsum([len(k) for k in sent])
    keys, of = np.unique(np.concatenate(sent), return_inverse=True)
    counts = np.bincount(of, np.concatenate([unpack(c, np.uint32) for c in rows["counts"]]), len(keys)).astype(np.int64)
    levels = CountFilter.of_counts(keys[counts > 0], counts[counts > 0]).levels(keys)
    word = keys & np.uint64(1) == 1
    out = [(None, int(rows["part"].iloc[0]), None, None, int(counts[word].sum()), int((counts[word] > 0).sum()))]
    for batch, part, asks, own in zip(rows["batch"], rows["part"], rows["asks"], np.split(of, ends[:-1])):
        if asks:
            out.append((batch, part, pack(levels[own]), pack(counts[own[word[own]]]), 0, 0))
    return pd.DataFrame(out, columns=["batch", "part", "levels", "counts", "uses", "kinds"]).astype({"batch": "Int64"})


def _score_batch(total: int, kinds: int):
    unit = float(np.log10(total + kinds + 1))

    def score(batch_rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row, answers = next(batch_rows.itertuples()), answers.sort_values("part")
        batch = Batch.of_row(row)
        keys, order, of_pair = batch.grams()
        first, n = batch.first, len(batch.kinds)
        about, exact = np.empty(len(keys)), np.empty(n, np.int64)
        about[order] = count_at(np.concatenate([unpack(x, np.uint8) for x in answers["levels"]]))
        exact[order[order < n]] = np.concatenate([unpack(x, np.int64) for x in answers["counts"]])
        alone, together, known = about[batch.tokens], about[n:][of_pair], exact[batch.tokens]
        before = np.concatenate(([0.0], alone[:-1]))
        before[first] = about[:n][batch.kinds == _END]  # as many texts start as end
        single = (alone + 1) / (total + kinds + 1)
        after = together / np.maximum(np.maximum(before, together), 1)
        models = [np.add.reduceat(np.log10((1 - w) * single + w * after), first) for w in PAIR_WEIGHTS]
        best = np.max(models, axis=0)
        scores = pd.DataFrame(
            {
                "id": pd.Series(row.ids, dtype=object),
                "n_tokens": batch.lengths.astype(np.int64),
                "n_known": np.add.reduceat((known > 0).astype(np.int64), first),
                "base_score": np.add.reduceat(np.log10(known + 1.0), first) - batch.lengths * unit,
                "score": best + np.log10(np.mean([10 ** (m - best) for m in models], axis=0)),
            }
        )
        return scores[np.frombuffer(row.scored, bool)]

    return score


def score_marked(texts: DataFrame) -> DataFrame:
    """Score the rows of ``texts`` (id, text, trains, scored) that are marked as scored, by counts from those that train.

    Returns the columns of ``score_texts``.
    """
    spark = texts.sparkSession
    prepare_workers(spark)
    key = texts.schema["id"].dataType
    packed = "trains binary, scored binary, kinds binary, tokens binary, lengths binary"
    batches = texts.select(F.col("id").cast("string").alias("id"), "text", "trains", "scored").mapInPandas(_read_batches, f"ids array<string>, asks boolean, {packed}")
    batches = cut_lineage(batches.withColumn("batch", F.monotonically_increasing_id()))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sent = batches.drop("ids").mapInPandas(_send_grams(parts), "part int, batch long, asks boolean, keys binary, counts binary")
    answers = cut_lineage(
        sent.groupBy("part").applyInPandas(_answer, "batch long, part int, levels binary, counts binary, uses long, kinds long")
    )
    total, kinds = (x or 0 for x in answers.agg(F.sum("uses"), F.sum("kinds")).first())
    asked = answers.where("batch IS NOT NULL").select("batch", "part", "levels", "counts")
    scored = batches.where("asks").groupBy("batch").cogroup(asked.groupBy("batch")).applyInPandas(
        _score_batch(total, kinds), "id string, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select(F.col("id").cast(key).alias("id"), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def score_texts(docs: DataFrame, training: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score whole texts by counts from all texts of ``training``; null texts count as empty.

    Returns one row per row of ``docs``: id, n_tokens (words and one end), n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by exact single-word counts plus one) and score (the model's log10 probability). Words are
    told apart by 64-bit hashes. With no training rows every token is unknown.
    """
    text = F.col(text_column).alias("text")
    marks = lambda trains: (F.lit(trains).alias("trains"), F.lit(not trains).alias("scored"))
    taught = training.select(F.lit(None).cast(docs.schema[id_column].dataType).alias("id"), text, *marks(True))
    return score_marked(docs.select(F.col(id_column).alias("id"), text, *marks(False)).unionAll(taught))


def language_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, by counts from six sevenths of the ids; the rest are held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    scored = score_marked(docs.select(F.col("doc_id").alias("id"), "text", (~held_out).alias("trains"), F.lit(True).alias("scored")))
    scored = scored.withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
