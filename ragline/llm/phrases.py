"""Phrases whose words occur together more often than apart, mined length by length.

The words of a corpus are kept as occurrence relations: (position, group) rows in order of
position, where a group is one word or phrase of one language. Pieces of text are set apart by a free position, so
two rows at adjacent positions belong to one piece. Each length takes three steps:

1. count the rows of each group, and keep only rows of frequent groups;
2. merge-join the relation with itself at adjacent positions: two phrases that overlap in all but their
   outer words make one phrase that is a word longer;
3. store the new relation, and go on with it.

Relations are packed into runs of about ``RUN_WORDS`` words. A run sends each of its groups once, with its number of
rows, so a phrase that fills a third of the corpus costs one row a run. Words are counted as rows. Phrases are far more,
and nearly all are rare, so a run sends them packed: dealt by a hash to shares of the whole, each of which one task counts.
Counting keeps the frequent groups of each run and gives them the same number everywhere; no list of words or
phrases is held in one place.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ragline.llm.language_model import pack, unpack
from ragline.llm.workers import prepare_workers
from ragline.session import cut_lineage

MIN_COUNT, LONGEST, PER_LANGUAGE = 100, 5, 2000
#: A phrase goes if a longer one holds it in at least this many of 100 places.
WITHIN_PERCENT = 100
RUN_WORDS = 4_000_000
#: One task counts the phrases of about so many words at a time.
SHORT_LIST = 1_000_000
#: In how many shares the phrases of one language are ranked before they meet.
SHARES = 64
#: A group's number is this times the run that names it, plus its place there.
GROUP_STEP = 1 << 31
#: Runs that one partition may hold. Larger ones need smaller input partitions.
RUNS_A_TASK = 4096

#: Bytes of a text as words need them: A-Z lower-cased, tabs as spaces, and one mark for everything that ends a piece.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _ENDS, b"abcdefghijklmnopqrstuvwxyz " + b"." * len(_ENDS))

_RUN = "run long, place int, uses int, at binary, places binary"
_PAIR_RUN = "run long, at binary, places binary, share long, first int, uses binary, left binary, right binary"
_PAIR_RUN_SCHEMA = pa.schema({
    "run": pa.int64(), "at": pa.binary(), "places": pa.binary(), "share": pa.int64(), "first": pa.int32(),
    "uses": pa.binary(), "left": pa.binary(), "right": pa.binary(),
})
_PAIRS = "run long, place int, left long, right long, uses long, group long"


def _packed(numbers: np.ndarray) -> bytes:
    return zlib.compress(pack(numbers.astype(np.uint32)), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    return unpack(zlib.decompress(packed), np.uint32)


def _packed_groups(groups: np.ndarray) -> bytes:
    return zlib.compress(pack(groups.astype(np.int64)), 1)


def _unpacked_groups(packed: bytes) -> np.ndarray:
    return unpack(zlib.decompress(packed), np.int64)


def _packed_relation(at: np.ndarray, places: np.ndarray) -> dict[str, bytes]:
    return {"at": _packed(np.diff(at, prepend=at.dtype.type(0))), "places": _packed(places)}


def _word_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of single words, from batches of (lang, text)."""
    task = TaskContext.get().partitionId()

    def finish(number: int) -> Iterator[pa.RecordBatch]:
        if number >= RUNS_A_TASK:
            raise ValueError("a partition holds too many words; read the texts in smaller partitions")
        places = np.concatenate(held)
        langs = [None] * next(free)
        words = langs.copy()
        for lang, numbers in known.items():
            for word, place in numbers.items():
                langs[place], words[place] = lang, word
        # Place 0 is the end of a piece and no word.
        uses = np.bincount(places, minlength=len(words))
        uses[0] = 0
        langs[0] = words[0] = None
        # One row for each word, numbered by place, and one with the whole relation, which has a row at every position.
        n, run = len(words), task * RUNS_A_TASK + number
        yield pa.record_batch({
            "run": np.full(n + 1, run), "place": pa.array([*range(n), None], pa.int32()), "uses": pa.array([*uses.tolist(), None], pa.int32()),
            "at": pa.nulls(n + 1, pa.binary()), "places": pa.array([None] * n + [_packed(places)], pa.binary()),
            "lang": pa.array([*langs, None], pa.string()), "word": pa.array([*words, None], pa.binary()).cast(pa.string()),
        })

    def start() -> tuple:
        free = count(1)
        return free, defaultdict(lambda: defaultdict(free.__next__, {b".": 0})), [], 0

    free, known, held, size = start()
    number = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
            words = text.translate(_PLAIN).replace(b".", b" . ").split()
            if words:
                held.append(np.fromiter(map(known[lang].__getitem__, words), np.uint32, len(words)))
                held.append(np.zeros(1, np.uint32))
                size += len(words)
            if size >= RUN_WORDS:
                yield from finish(number)
                free, known, held, size = start()
                number += 1
    if held:
        yield from finish(number)


def _longer_runs(relation: pa.Table, frequent: pa.Table, shares: int) -> pa.Table:
    """Keep the rows of a run's frequent groups (place, group), and join those at adjacent positions.

    Returns one row with the longer relation, and one for each share with the pairs dealt to it, whose places count from ``first``.
    """
    if not len(relation) or not len(frequent):
        return _PAIR_RUN_SCHEMA.empty_table()
    packed = relation.to_pylist()[0]
    places = _unpacked(packed["places"])
    at = np.arange(len(places), dtype=np.uint32) if packed["at"] is None else np.cumsum(_unpacked(packed["at"]), dtype=np.uint32)
    numbers = frequent.column("place").to_numpy()
    group_of = np.full(max(int(places.max()), int(numbers.max())) + 1, -1)
    group_of[numbers] = frequent.column("group").to_numpy()
    kept = group_of[places] >= 0
    at, places = at[kept], places[kept].astype(np.int64)
    first = np.flatnonzero(at[1:] == at[:-1] + 1)
    if not len(first):
        return _PAIR_RUN_SCHEMA.empty_table()
    size = len(group_of)
    pairs, place, uses = np.unique(places[first] * size + places[first + 1], return_inverse=True, return_counts=True)
    left, right = group_of[pairs // size], group_of[pairs % size]
    share = share_of(left, right, shares)
    order = np.argsort(share, kind="stable")
    new_place = np.empty(len(order), np.int64)
    new_place[order] = np.arange(len(order))
    starts = np.flatnonzero(np.diff(share[order], prepend=-1))
    rows = [{"run": packed["run"], **_packed_relation(at[first], new_place[place])}]
    for begin, own in zip(starts.tolist(), np.split(order, starts[1:])):
        rows.append({"run": packed["run"], "share": int(share[own[0]]), "first": begin, "uses": _packed(uses[own]),
                     "left": _packed_groups(left[own]), "right": _packed_groups(right[own])})
    return pa.Table.from_pylist(rows, _PAIR_RUN_SCHEMA)


def share_of(left: np.ndarray, right: np.ndarray, shares: int) -> np.ndarray:
    """The share that counts each pair, whatever run it is in."""
    mixed = (left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ right.astype(np.uint64)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return ((mixed >> np.uint64(32)) % np.uint64(shares)).astype(np.int64)


def _frequent_pairs(share: pa.Table, min_count: int) -> pa.Table:
    """Count one share's pairs over all runs; each run's frequent ones, with their uses everywhere and their number."""
    rows = share.select(["run", "first", "uses", "left", "right"]).to_pylist()
    uses = [_unpacked(r["uses"]) for r in rows]
    run = np.repeat([r["run"] for r in rows], [len(u) for u in uses])
    place = np.concatenate([np.arange(r["first"], r["first"] + len(u)) for r, u in zip(rows, uses)])
    left, right = (np.concatenate([_unpacked_groups(r[side]) for r in rows]) for side in ("left", "right"))
    order = np.lexsort((place, run, right, left))
    left, right, run, place = left[order], right[order], run[order], place[order]
    starts = np.flatnonzero(np.r_[True, (left[1:] != left[:-1]) | (right[1:] != right[:-1])])
    total = np.add.reduceat(np.concatenate(uses)[order].astype(np.int64), starts)
    held_by = np.diff(np.r_[starts, len(order)])
    kept = np.repeat(total >= min_count, held_by)
    number = np.repeat(run[starts] * GROUP_STEP + place[starts], held_by)
    return pa.table({"run": run[kept], "place": place[kept].astype(np.int32), "left": left[kept], "right": right[kept],
                     "uses": np.repeat(total, held_by)[kept], "group": number[kept]})


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Words and phrases of up to ``longest`` words that occur at least ``min_count`` times in their language.

    ``docs`` has lang and text. Returns (lang, phrase, words, uses) and the number of all words of each language (lang, n).
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    runs = cut_lineage(texts.mapInArrow(_word_runs, f"{_RUN}, lang string, word string"))
    totals = cut_lineage(runs.where("word IS NOT NULL").groupBy("lang").agg(F.sum("uses").alias("n")))

    shares = 1 + (totals.agg(F.sum("n")).first()[0] or 0) // max(1, SHORT_LIST)

    # The least (run, place) that holds a group is its number everywhere. A word has a row for each run that holds it.
    number = F.col("run") * F.lit(GROUP_STEP) + F.col("place")
    same = Window.partitionBy("lang", "word")
    held = cut_lineage(runs.where("uses > 0").select(
        "run", "place", "lang", "word", F.sum("uses").over(same).alias("uses"), F.min(number).over(same).alias("group")
    ).where(F.col("uses") >= min_count))
    found, names = [], None
    for length in range(1, longest + 1):
        frequent = held.where(F.col("group") == number)
        if names is None:
            names = frequent.select("group", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "uses")
        else:
            of_left = names.select(F.col("group").alias("left"), "lang", F.col("phrase").alias("start"))
            of_right = names.select(F.col("group").alias("right"), "last")
            names = cut_lineage(frequent.join(of_left, "left").join(of_right, "right").select(
                "group", "lang", F.concat_ws(" ", "start", "last").alias("phrase"), "last", "uses"))
        found.append(names.select("lang", "phrase", F.lit(length).alias("words"), "uses"))
        if length == longest or held.isEmpty():
            break
        back = held.select(F.col("run").alias("held_by"), "place", "group")
        relations = runs.where("places IS NOT NULL").select("run", "at", "places")
        runs = cut_lineage(relations.groupBy("run").cogroup(back.groupBy("held_by")).applyInArrow(
            lambda relation, frequent: _longer_runs(relation, frequent, shares), _PAIR_RUN))
        held = cut_lineage(runs.where("share IS NOT NULL").select("share", "run", "first", "uses", "left", "right").groupBy("share").applyInArrow(
            lambda share: _frequent_pairs(share, min_count), _PAIRS))
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    return phrases, totals


#: floor(1000 * a * n / (l * r)), in whole numbers of up to 38 digits.
SCORE = """(cast(a * 1000 as decimal(18,0)) * cast(n as decimal(18,0)))
           div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))"""


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, per_language: int = PER_LANGUAGE,
                 within_percent: int = WITHIN_PERCENT) -> DataFrame:
    """The highest-scoring phrases of two words and more in each language.

    ``docs`` has lang (null: ``und``) and text (null: empty); repeated rows count each time. A phrase that is cut in two
    parts scores 1000 times how often it occurs, against how often its parts would meet by chance; its lowest-scoring cut counts.
    Phrases that hardly occur outside a longer one are left out. Returns lang, rank, phrase, a (occurrences), l and r (those
    of the two parts), n (words of the language) and score; no rows where nothing is frequent.
    """
    phrases, totals = frequent_phrases(docs, min_count, longest)
    phrases = cut_lineage(phrases)
    candidates = phrases.where("words > 1").withColumnRenamed("uses", "a")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("start"), F.expr("substring_index(phrase, ' ', k - words)").alias("rest"))
    part = lambda name, uses: phrases.select("lang", F.col("phrase").alias(name), F.col("uses").alias(uses))
    scored = cuts.join(part("start", "l"), ["lang", "start"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    lowest = F.min(F.struct(F.expr(SCORE).alias("score"), "k", "l", "r")).alias("cut")
    scored = scored.groupBy("lang", "phrase", "a", "n").agg(lowest).select("lang", "phrase", "a", "n", "cut.*")

    # A phrase inside a much longer one is inside all lengths between, so one word more is enough to look at.
    inner = F.explode(F.expr("array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))"))
    held = candidates.where("words > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
    alone = scored.join(held, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("inside") * 100 < F.col("a") * within_percent, F.lit(True)))

    def best(rows: DataFrame, *groups: str) -> DataFrame:
        order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.desc("a"), "phrase")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)

    # A language's phrases are ranked in shares first, so that the last task gets the best of each only.
    shares = best(alone.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))), "lang", "share")
    return best(shares, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrase_report(spark: SparkSession, folder: str) -> DataFrame:
    """The first 2000 phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
