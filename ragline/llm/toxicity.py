"""Toxicity scores from class-conditional Kneser-Ney models.

Two letter models, one of toxic and one of ordinary texts, are estimated
from labelled documents. Only their highest order is their own: both back off to the same
lower orders, built from continuation counts over the words of both classes. A rare
expression then differs between the classes only by what was seen of it, and ordinary text gets nearly the
same likelihood from both.

Each word gets the difference of its two log-likelihoods, and a text that of its ``WORDS`` most toxic words, since a
few remarks make a long text toxic. The longer a text, the higher its highest ratios come out by
chance, about with the logarithm of its length. That is taken off, so texts of all lengths compare. Logistic
regression on texts that the models haven't seen turns the rest into a probability.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from heapq import nlargest
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ragline.llm.workers import prepare_workers
from ragline.session import cut_lineage

#: Letters of context: enough to tell a word from others that start like it.
ORDER = 7
DISCOUNT = 0.75
#: How many different words speak for a text, and how much their ratios rise together when a text grows e-fold.
WORDS, LENGTH_WEIGHT = 3, 1.5
#: Labelled rows per class that the models are fitted on, about; drawn by a hash of the id.
TRAIN_ROWS = 4000
#: Word scores that a Python worker remembers.
REMEMBERED = 500_000
TOXIC_FROM = 0.7

_SECOND = 1 << 40
_START, _END = "\x02", "\x03"
#: Words are runs of letters and digits of a lower-cased text.
WORD = r"[^\W_]+"


def _grams(word: str) -> list[str]:
    padded = _START * ORDER + word + _END
    return [padded[i : i + ORDER + 1] for i in range(len(word) + 1)]


class LetterModels:
    """Log-likelihood ratio of words under the toxic and the ordinary model.

    ``counts`` yields words with their numbers of uses in ordinary and in toxic texts.
    """

    def __init__(self, counts: Iterable[tuple[str, int, int]]):
        # There are millions of grams, so two numbers are kept as one: first + _SECOND * second.
        self.uses: dict[str, int] = defaultdict(int)
        for word, ordinary, toxic in counts:
            for gram in _grams(word):
                self.uses[gram] += ordinary + _SECOND * toxic
        self.shared = self._shared()

    def _shared(self) -> dict[str, float]:
        """Probability of each lower-order gram's last letter after the others, from continuation counts of both classes."""
        # Continuations: in how many different contexts, one letter longer, a gram occurs. One table for each length of gram.
        continued: list[dict[str, float]] = []
        for _ in range(ORDER):
            continued.append(Counter(g[1:] for g in (continued[-1] if continued else self.uses)))
        lower = {"": 1 / (len({g[-1] for g in self.uses}) + 1)}
        while continued:  # from single letters on, so that only two lengths are needed at a time
            grams, after = continued.pop(), defaultdict(int)
            for gram, n in grams.items():
                after[gram[:-1]] += n + _SECOND
            for gram, n in grams.items():
                kinds, total = divmod(after[gram[:-1]], _SECOND)
                grams[gram] = (max(n - DISCOUNT, 0) + DISCOUNT * kinds * lower[gram[1:]]) / total
            lower = grams
        return lower

    def ratios(self) -> dict[str, float]:
        """Log of the toxic over the ordinary probability of each gram's last letter.

        A letter never seen after a context leaves both classes with their share
        for the shared lower order, whatever the letter: that ratio stands under the context alone.
        """
        table = {}
        for context, grams in groupby(sorted(self.uses), key=lambda gram: gram[:-1]):
            uses = {gram: divmod(self.uses[gram], _SECOND)[::-1] for gram in grams}
            total = [sum(use[c] for use in uses.values()) for c in (0, 1)]
            kinds = [sum(use[c] > 0 for use in uses.values()) for c in (0, 1)]
            rest = [DISCOUNT * kinds[c] / total[c] if total[c] else 1.0 for c in (0, 1)]
            table[context] = math.log(rest[1] / rest[0])
            for gram, use in uses.items():
                lower = self.shared[gram[1:]]
                given = [(max(use[c] - DISCOUNT, 0) + DISCOUNT * kinds[c] * lower) / total[c] if total[c] else lower for c in (0, 1)]
                table[gram] = math.log(given[1] / given[0])
        return table


class WordScores(dict):
    """Log-likelihood ratio of each word, worked out once."""

    def __init__(self, ratios: dict[str, float]):
        self.ratios = ratios

    def __missing__(self, word: str) -> float:
        known = self.ratios
        score = sum(known[g] if g in known else known.get(g[:-1], 0.0) for g in _grams(word))
        if len(word) <= 64:
            self[word] = score
        return score

    def text(self, text: str | None) -> float:
        """The ratios of the most toxic words, less what a text of this length reaches by chance."""
        words = re.findall(WORD, (text or "").lower())
        if len(self) > REMEMBERED:
            self.clear()
        highest = nlargest(WORDS, map(self.__getitem__, set(words)))
        return sum(highest) - LENGTH_WEIGHT * math.log(len(words) + 10)


def calibrate(ratios: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """The likeliest (floor, steepness, middle) of floor + (1 - floor) * logistic(steepness * (ratio - middle)).

    The floor is the share of toxic labels among texts in which nothing toxic shows. Both classes weigh the same, however
    rare one is, so the score doesn't depend on how many toxic texts were labelled. With one class only, the score is that class's share everywhere.
    """
    if len(toxic) == 0 or toxic.all() or not toxic.any():
        return (float(toxic.mean()) if len(toxic) else 0.0, 0.0, math.inf)
    best = (math.inf, (0.0, 1.0, 0.0))
    weight = np.where(toxic, 1 / toxic.sum(), 1 / (~toxic).sum())
    for floor in (0.0, 0.001, 0.003, 0.01, 0.03, 0.1, 0.3):
        for steepness in (0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 4.0):
            for middle in np.linspace(ratios.min(), ratios.max(), 60):
                p = np.clip(_probability(ratios, (floor, steepness, float(middle))), 1e-4, 1 - 1e-4)
                loss = -(weight * np.log(np.where(toxic, p, 1 - p))).sum()
                if loss < best[0] - 1e-12:
                    best = (loss, (floor, steepness, float(middle)))
    return best[1]


def _probability(ratios: np.ndarray, fitted: tuple[float, float, float]) -> np.ndarray:
    floor, steepness, middle = fitted
    if math.isinf(middle):
        return np.full(len(ratios), floor)
    return floor + (1 - floor) / (1 + np.exp(-np.clip(steepness * (ratios - middle), -50, 50)))


_remembered: dict[str, WordScores] = {}


class ToxicityModel:
    """Scores text columns; ``fit`` learns it from labelled rows."""

    def __init__(self, spark: SparkSession, ratios: dict[str, float], fitted: tuple[float, float, float]):
        self.shared, self.fitted, self.key = spark.sparkContext.broadcast(ratios), fitted, uuid.uuid4().hex

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> ToxicityModel:
        """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic), on about ``train_rows`` rows per class.

        Rows are drawn by a hash of the id. A quarter of them sets the probabilities and isn't counted in the
        models. Rows with a null in any of these columns teach nothing.
        """
        spark = docs.sparkSession
        prepare_workers(spark)
        labels = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL")
        draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
        shares = {r["toxic"]: train_rows / r["count"] for r in labels.groupBy("toxic").count().collect()}
        share = F.when(F.col("toxic") == 1, shares.get(1, 0.0)).otherwise(shares.get(0, 0.0))
        drawn = labels.where(draw < share).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        # At most about 2 * train_rows pairs of numbers, whatever the size of the tables.
        sample = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(drawn), "doc_id")
        sample = cut_lineage(sample.withColumn("checks", F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0))
        words = sample.where("NOT checks").select("toxic", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]+)"), 1)).alias("word"))
        counts = words.groupBy("word").agg(F.sum(1 - F.col("toxic")).alias("ordinary"), F.sum("toxic").alias("toxic")).toArrow()
        rows = (tuple(row.values()) for part in counts.to_batches(max_chunksize=10_000) for row in part.to_pylist())
        model = cls(spark, LetterModels(rows).ratios(), (0.0, 1.0, 0.0))
        checked = sample.where("checks").select("toxic", model.ratio(F.col("text")).alias("ratio")).toPandas()
        model.fitted = calibrate(checked["ratio"].to_numpy(float), checked["toxic"].to_numpy() == 1)
        return model

    def ratio(self, text: Column) -> Column:
        """The log-likelihood ratio of each text, corrected for its length."""
        shared, key = self.shared, self.key

        @F.pandas_udf("double")
        def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            scores = _remembered.get(key)
            if scores is None:
                _remembered.clear()
                scores = _remembered[key] = WordScores(shared.value)
            for texts in batches:
                yield pd.Series([scores.text(t) for t in texts], dtype=float)

        return of_batches(text)

    def score(self, text: Column) -> Column:
        """Probability from 0 to 1 that a whole text is toxic; null and empty texts get a score too."""
        floor, steepness, middle = self.fitted
        if math.isinf(middle):
            return F.when(text.isNull(), F.lit(floor)).otherwise(F.lit(floor))
        return F.lit(floor) + F.lit(1 - floor) / (1 + F.exp(F.lit(steepness) * (F.lit(middle) - self.ratio(text))))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, with models learnt from two thirds of the ids; the rest are held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    model = ToxicityModel.fit(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int")
    )
