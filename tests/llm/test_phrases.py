"""Phrase mining against a plain count of all phrases, with odd rows."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from ragline.llm import phrases

DOCS = "lang string, text string, uses int, phrase string"


def plain_collocations(rows, least: int, longest: int, within: int) -> dict:
    """Score, occurrences, parts and words of each phrase that stays, by language and phrase."""
    uses, words = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(found)
            uses.update((lang or "und", *found[i : i + k]) for k in range(1, longest + 1) for i in range(len(found) - k + 1))
    frequent = {g: n for g, n in uses.items() if len(g) > 2 and n >= least}
    out = {}
    for (lang, *phrase), a in frequent.items():
        longer = [n for (other, *p), n in frequent.items() if other == lang and len(p) > len(phrase)
                  and any(p[i : i + len(phrase)] == phrase for i in range(len(p)))]
        if any(100 * n >= within * a for n in longer):
            continue
        cuts = [(uses[(lang, *phrase[:k])], uses[(lang, *phrase[k:])]) for k in range(1, len(phrase))]
        score, _, (l, r) = min((1000 * a * words[lang] // (l * r), k, (l, r)) for k, (l, r) in enumerate(cuts))
        out[lang, " ".join(phrase)] = (a, l, r, words[lang], score)
    return out


@pytest.mark.parametrize("run_words, short_list, within", [(7, 0, 100), (10**6, 1000, 60)])
def test_phrases_match_a_plain_count(spark, monkeypatch, run_words, short_list, within):
    monkeypatch.setattr(phrases, "RUN_WORDS", run_words)
    monkeypatch.setattr(phrases, "SHORT_LIST", short_list)
    texts = ["New York City is big. new york\tcity!", "the new york times, the new", "a a a a a a", "É york É york", "x\x0by z", None, "", " ,;", "new york city is"]
    rows = [(lang, text, 1, "x") for lang in ("en", None, "und", "fr") for text in texts] * 2
    got = phrases.collocations(spark.createDataFrame(rows, DOCS), min_count=3, longest=4, within_percent=within).collect()
    want = plain_collocations([r[:2] for r in rows], 3, 4, within)
    assert {(r["lang"], r["phrase"]): (r["a"], r["l"], r["r"], r["n"], r["score"]) for r in got} == want
    for lang in ("en", "und", "fr"):
        order = sorted((-w[4], -w[0], p.encode()) for (of, p), w in want.items() if of == lang)
        assert [r["phrase"].encode() for r in sorted(got, key=lambda r: r["rank"]) if r["lang"] == lang] == [p for *_, p in order]


def test_only_the_best_phrases_of_a_language_are_returned(spark):
    docs = spark.createDataFrame([("en", "one two. three four. five six")] * 3 + [("fr", "un deux")] * 3, "lang string, text string")
    got = phrases.collocations(docs, min_count=3, per_language=2).collect()
    assert sorted((r["lang"], r["rank"], r["phrase"]) for r in got) == [("en", 1, "five six"), ("en", 2, "one two"), ("fr", 1, "un deux")]
    assert phrases.collocations(docs.limit(0), min_count=3).count() == 0
    assert phrases.collocations(docs, min_count=100).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, l, r = 3_000_000_000_001, 20_000_000_000_003, 5_000_000_000_017, 4_000_000_000_037
    row = spark.createDataFrame([(a, n, l, r)], "a long, n long, l long, r long").selectExpr(phrases.SCORE).first()
    assert row[0] == 1000 * a * n // (l * r)
