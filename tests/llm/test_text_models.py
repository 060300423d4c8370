"""Language, toxicity and language-model scores on texts made up for the tests."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ragline.llm.language_id import LanguageDetector
from ragline.llm.language_model import score_texts
from ragline.llm.toxicity import TOXIC_FROM, LetterModels, ToxicityModel

SYLLABLES = {"xa": ["ka", "to", "mi", "ren", "sol"], "yb": ["übe", "zwi", "gra", "pfle", "och"]}


def prose(rng, lang: str, n: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES[lang], rng.integers(1, 4))) for _ in range(n))


def test_language_of_unseen_texts(spark):
    rng = np.random.default_rng(1)
    rows = [(i, prose(rng, lang, 30), lang) for i in range(200) for lang in SYLLABLES]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    detector = LanguageDetector.fit(docs.where("doc_id < 150"))
    found = docs.where("doc_id >= 150").select("lang", detector.detect(F.col("text")).alias("f")).select("lang", "f.*", F.col("f.lang").alias("p"))
    assert found.where("accepted").count() == 100 and all(r[0] == r["p"] and 0.5 <= r["score"] <= 1 for r in found.collect())
    odd = spark.createDataFrame([(None,), ("",), ("12 ½ !?",)], "text string").select(detector.detect(F.col("text")).alias("f"))
    assert {tuple(r["f"]) for r in odd.collect()} == {("und", 0.0, False)}
    untaught = LanguageDetector.fit(docs.limit(0))
    assert docs.limit(1).select(untaught.detect(F.col("text"))["lang"]).first()[0] == "und"


def test_one_insult_shows_in_a_long_text(spark):
    rng = np.random.default_rng(2)
    rows, labels = [], []
    for i in range(600):
        text = prose(rng, "xa", int(rng.integers(20, 200))).split()
        if i % 5 == 0:
            text.insert(int(rng.integers(len(text))), "grumblefink")  # made-up insult
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 5 == 0)))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    model = ToxicityModel.fit(docs, spark.createDataFrame([*labels, (900, None)], "doc_id long, toxic int").where("doc_id < 400 OR doc_id = 900"))
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", model.score(F.col("text")).alias("s")).collect()}
    assert all((scores[i] >= 0.7) == (i % 5 == 0) for i in range(400, 600)) and scores[900] == scores[901] < 0.7
    nothing = ToxicityModel.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(nothing.score(F.col("text")).alias("s")).distinct().collect()[0]["s"] == 0.0


def test_base_score_is_exact_and_repeats_score_higher(spark):
    rng = np.random.default_rng(3)
    texts = [prose(rng, "xa", 40) for _ in range(60)] + [None, "", "Unseen WORDS ka"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    count = Counter(t for i in range(62) for t in tokens[i])
    total = sum(count.values())
    got = {r["id"]: r for r in score_texts(docs, docs.where("doc_id < 62")).collect()}
    for i, own in enumerate(tokens):
        base = sum(math.log10((count[t] + 1) / (total + len(count) + 1)) for t in own)
        assert math.isclose(got[i]["base_score"], base, abs_tol=1e-9)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(own), sum(count[t] > 0 for t in own), total)
        assert got[i]["score"] < 0
    assert score_texts(docs.limit(0), docs).count() == 0
    assert score_texts(docs, docs.limit(0)).where("n_known = 0 AND train_tokens = 0").count() == len(texts)


def test_one_copy_in_training_is_recognised(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(f"word{n}" for n in rng.integers(0, 2000, 60)) for _ in range(400)]
    mixed = [" ".join(rng.permutation(t.split())) for t in texts[:20]]  # made up: the same words in an order not seen before
    docs = spark.createDataFrame([*((str(i), t) for i, t in enumerate(texts[:20] + mixed)), (None, texts[0])], "doc_id string, text string")
    got = {r["id"]: r["score"] for r in score_texts(docs, spark.createDataFrame([(t, None) for t in texts], "text string, doc_id string")).collect()}
    assert len(got) == 41 and got[None] == got["0"]
    assert all(got[str(i)] > got[str(i + 20)] + 30 for i in range(20))


def test_toxic_words_are_found_in_every_language_and_length(spark):
    """Words that share only their start with toxic ones seen before count too. All texts are made up for the test."""
    rng = random.Random(8)
    made = lambda syllables, start="": start + "".join(rng.choices(syllables, k=3))
    languages = [("ka", "lo", "mi", "tu", "re"), ("sch", "ein", "ung", "ber", "ach"), ("eau", "ion", "ent", "que", "oir")]
    insults = ("zork", "achach", "ionque")
    docs, labels = [], []
    for i in range(900):
        syllables, insult, toxic = languages[i % 3], insults[i % 3], i // 3 % 5 == 0
        words = [made(syllables) for _ in range(rng.choice((8, 40, 400)))]
        if toxic:
            words[3:3] = [made(syllables, insult) for _ in range(4)]
        docs.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs, labels = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    held_out = F.col("doc_id") % 4 == 1
    model = ToxicityModel.fit(docs, labels.where(~held_out))
    found = docs.where(held_out).join(labels, "doc_id").select("doc_id", "toxic", (model.score(F.col("text")) >= TOXIC_FROM).alias("flagged")).collect()
    for language in range(3):
        flagged = [r["flagged"] for r in found if r["toxic"] and r["doc_id"] % 3 == language]
        assert sum(flagged) >= 0.8 * len(flagged) > 0
    ordinary = [r["flagged"] for r in found if not r["toxic"]]
    assert sum(ordinary) <= 0.05 * len(ordinary)


def test_letter_models_take_little_memory_while_they_are_fitted():
    """Words are made up for the test."""
    letters = np.random.default_rng(5).integers(97, 123, size=(20_000, 8)).astype(np.uint8)
    words = [(row.tobytes().decode(), 3, i % 2) for i, row in enumerate(letters)]
    tracemalloc.start()
    try:
        table = LetterModels(words).ratios()
        assert tracemalloc.get_traced_memory()[1] / len(table) < 400  # bytes a gram
    finally:
        tracemalloc.stop()
