"""Language identification from averaged hashed subword embeddings.

A text's letters are cut into subwords of 3 to 5 bytes within words; each is
hashed to one of ``BUCKETS`` embeddings. Their average goes through a linear
softmax. Both layers are trained together by stochastic gradient descent. A
temperature, fitted on rows that training hasn't seen, makes the highest probability match how
often it is right, and texts below ``REJECT_BELOW`` are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ragline.llm.workers import prepare_workers

BUCKETS = 1 << 15
DIMENSIONS = 16
SUBWORDS = (3, 4, 5)
#: Labelled rows per language that the model is fitted on, about; drawn by a hash of the id.
TRAIN_ROWS = 1500
EPOCHS, RATE = 4, 2.0
REJECT_BELOW = 0.4
UNDETERMINED = "und"

#: Bytes of a long text looked at together.
BLOCK = 1 << 20
#: ASCII bytes other than letters become spaces; bytes of other characters stay.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def subwords(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of all subwords, block by block; words are bounded by spaces, which count as part of a subword."""
    raw = b" " + text.lower().encode("utf-8", "replace").translate(_LETTERS) + b" "
    for at in range(0, len(raw), BLOCK):
        letters = np.frombuffer(raw[at : at + BLOCK + max(SUBWORDS) - 1], np.uint8)
        space = letters == 32
        for n in SUBWORDS:
            size = min(len(letters) - n + 1, BLOCK)  # later starts belong to the next block
            if size < 1:
                continue
            code, inside = np.full(size, n, np.uint64), np.zeros(size, bool)
            for k in range(n):
                code = (code << np.uint64(8)) | letters[k : k + size]
                if 0 < k < n - 1:
                    inside |= space[k : k + size]
            yield ((code[~inside] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)).astype(np.int32)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """Class scores of each bucket (embedding times output layer), biases, and the temperature."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def scores(self, text: str) -> np.ndarray | None:
        """Class scores of a whole text; null if it has no letter."""
        if not any(map(str.isalpha, text)):
            return None
        total, n = np.zeros(len(self.languages)), 0
        for buckets in subwords(text):
            held = np.bincount(buckets, minlength=BUCKETS) if len(buckets) > BUCKETS else None
            total += held @ self.table if held is not None else self.table[buckets].sum(axis=0, dtype=float)
            n += len(buckets)
        return total / max(n, 1) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and calibrated probability; ``und`` and 0 for a text without letters."""
        scores = self.scores(text or "") if self.languages else None
        if scores is None:
            return UNDETERMINED, 0.0
        p = softmax(scores / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def train(rows: list[tuple[np.ndarray, np.ndarray, int]], languages: list[str], seed: int = 7) -> LanguageModel:
    """Stochastic gradient descent over rows of (buckets, how often each occurs, class)."""
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    out, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    order = rng.permutation(len(rows))
    unseen, seen = order[: len(rows) // 5], order[len(rows) // 5 :]
    steps = EPOCHS * max(1, len(seen))
    for step in range(steps if len(seen) else 0):
        if step % len(seen) == 0:
            rng.shuffle(seen)
        buckets, counts, label = rows[seen[step % len(seen)]]
        share = counts / counts.sum()
        mean = share @ embed[buckets]
        error = softmax(mean @ out + bias)
        error[label] -= 1
        rate = RATE * (1 - step / steps)
        back = out @ error
        out -= rate * np.outer(mean, error)
        bias -= 0.01 * rate * error
        embed[buckets] -= rate * share[:, None] * back * min(len(buckets), 50)
    model = LanguageModel(languages, embed @ out, bias)
    checked = [(counts / counts.sum() @ model.table[buckets] + bias, label) for buckets, counts, label in (rows[i] for i in unseen)]
    if checked:
        scores, right = np.array([s for s, _ in checked]), np.array([label for _, label in checked])
        wrong = 1 / (len(right) + 1)  # one wrong row is allowed for; else a flawless check would mean full certainty

        def loss(temperature: float) -> float:
            p = softmax(scores / temperature)[np.arange(len(right)), right]
            return -((1 - wrong) * np.log(p + 1e-12) + wrong * np.log(1 - p + 1e-12)).mean()

        model.temperature = min((0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 1.0, 1.5, 2.0, 3.0, 5.0), key=loss)
    model.table = model.table.astype(np.float32)
    return model


class LanguageDetector:
    """Predicts the language of text columns; ``fit`` learns it from labelled rows."""

    def __init__(self, spark: SparkSession, model: LanguageModel):
        prepare_workers(spark)
        self.model, self.shared = model, spark.sparkContext.broadcast(model)

    @classmethod
    def fit(cls, docs: DataFrame, train_rows: int = TRAIN_ROWS) -> LanguageDetector:
        """Learn from ``docs`` (doc_id, text, lang), on about ``train_rows`` rows per language.

        Rows without language or letters teach nothing. With no rows left, every text is undetermined.
        """
        spark = docs.sparkSession
        prepare_workers(spark)
        docs = docs.where("lang IS NOT NULL AND text IS NOT NULL")
        counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
        draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
        share = F.create_map(*[F.lit(x) for lang, n in sorted(counts.items()) for x in (lang, train_rows / n)]) if counts else None

        @F.pandas_udf("buckets binary, counts binary")  # packed, for the driver to hold them as they are
        def histogram(texts: pd.Series) -> pd.DataFrame:
            rows = []
            for text in texts:
                found = np.concatenate(list(subwords(text)) or [np.zeros(0, np.int32)])
                buckets, n = np.unique(found, return_counts=True)
                rows.append((buckets.astype("<u2").tobytes(), n.astype("<f4").tobytes()))
            return pd.DataFrame(rows, columns=["buckets", "counts"])

        languages = sorted(counts)
        rows = []
        if counts:
            drawn = docs.where(draw < share[F.col("lang")]).select("lang", histogram("text").alias("h")).select("lang", "h.*")
            for row in drawn.toLocalIterator():
                if row["buckets"]:
                    rows.append((np.frombuffer(row["buckets"], "<u2"), np.frombuffer(row["counts"], "<f4"), languages.index(row["lang"])))
        return cls(spark, train(rows, languages))

    def detect(self, text: Column) -> Column:
        """A struct of lang, score (calibrated probability) and accepted (false below ``REJECT_BELOW``) for each whole text."""
        shared = self.shared

        @F.pandas_udf("lang string, score double, accepted boolean")
        def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                found = pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])
                yield found.assign(accepted=found["score"] >= REJECT_BELOW)

        return of_batches(text)


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, with a model learnt from four fifths of the ids; the rest are held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    detector = LanguageDetector.fit(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), detector.detect(F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"
    )
