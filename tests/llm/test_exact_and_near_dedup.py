"""Duplicate operators against brute force, with odd rows."""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash

from corpus_pipeline import first_copies, one_of_each_group
from ragline.llm import embedding_dedup
from ragline.llm.components import components, connect
from ragline.llm.exact_dedup import exact_duplicates
from ragline.llm.simhash import close_pairs, fingerprint, near_duplicates

DOCS = "doc_id long, text string, id string, digest int"
ROWS = [(1, "a b", "x", 0), (2, "a b", "y", 0), (3, None, "x", 1), (4, "", None, None), (5, "A b", "x", 2), (5, "A b", "x", 2), (None, "a b", "z", 3)]


def test_exact_groups_keep_either_end(spark):
    docs = spark.createDataFrame(ROWS, DOCS)
    for keep, of_ab, of_empty in (("smallest", 1, 3), ("largest", 2, 4)):
        rows = exact_duplicates(docs, keep=keep).collect()
        got = sorted((r["id"] or 0, r["keep_id"], r["group_size"], r["kept"]) for r in rows)
        want = [(i, of_ab, 3, i == of_ab) for i in (0, 1, 2)] + [(i, of_empty, 2, i == of_empty) for i in (3, 4)] + [(5, 5, 2, True)] * 2
        assert got == want
    assert {bytes(r["digest"]) for r in rows} == {hashlib.sha256(t).digest() for t in (b"a b", b"", b"A b")}
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_one_row_stays_though_ids_repeat_or_are_missing(spark):
    texts = {c: " ".join(f"{c}{n}" for n in range(40)) for c in "abcd"}
    rows = [(7, "a"), (7, "a"), (3, "b"), (2, "b"), (None, "b"), (None, "c"), (None, "c"), (7, "d")]
    docs = spark.createDataFrame([(i, texts[c], f"own {c}") for i, c in rows], "doc_id long, text string, row string")
    for stage in (first_copies, one_of_each_group):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert all(r["row"] == f"own {r['text'][0]}" for r in kept.collect())
        assert sorted(((r["text"][0], r["doc_id"]) for r in kept.collect()), key=str) == [("a", 7), ("b", 2), ("c", None), ("d", 7)]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 7), (101, 100)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(11, 41)} | {i: 100 for i in range(101, 160)}


def plain_fingerprint(text: str, n: int) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


def test_fingerprint_is_the_plain_one():
    for text in ("", " \t\n", "one", "One  two\x0bthree", "a b c d", "É é a b c d e f g", "x y " * 300):
        assert fingerprint(text, 4) == plain_fingerprint(text, 4)


def test_close_pairs_find_all():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 300, dtype=np.uint64)
    other = np.concatenate([base ^ (np.uint64(1) << rng.integers(0, 63, 300, dtype=np.uint64)) for _ in range(3)] + [base])
    got = {(int(a), int(b)) for i, j in close_pairs(base, other, 4) for a, b in zip(i, j)}
    want = np.argwhere(np.bitwise_count(base[:, None] ^ other) <= 4)
    assert got == {(int(a), int(b)) for a, b in want}


def test_near_duplicate_groups_match_brute_force(spark):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(rng.choice(words, 120)) for _ in range(20)]
    texts += [t.replace(" ", "  ", 3).upper() for t in texts[:5]] + [t + " more" for t in texts[:10]] + ["", None, "one two"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    prints = np.array([fingerprint(t, 4) for t in texts]).view(np.uint64)
    root = np.arange(len(texts))
    connect(root, *np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 4))
    got = {r["id"]: r["component_id"] for r in near_duplicates(docs).collect()}
    assert got == dict(enumerate(root.tolist()))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_linked_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 50)
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(12, 16))
    vectors = [list(map(float, centres[i % 12] + rng.normal(scale=0.2, size=16))) for i in range(240)]
    vectors += [vectors[0]] * 5 + [[v * 1e200 for v in vectors[1]], [0.0] * 16, None, [], [float("nan")] * 16, [None] * 16, vectors[2][:8]]
    usable = [i for i, v in enumerate(vectors) if v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.array([np.array(vectors[i]) / max(map(abs, vectors[i])) for i in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    root = np.arange(len(usable))
    connect(root, *np.nonzero(close))
    want = {i: (0, i) for i in range(len(vectors))}
    want |= {i: (int(n), usable[r]) for i, n, r in zip(usable, close.sum(axis=1), root)}
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r["id"]: (r["n_links"], r["component_id"]) for r in embedding_dedup.near_duplicate_vectors(frame).collect()}
    assert close.sum() > 100 and got == want
    assert embedding_dedup.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_vectors_are_sent_once_to_each_block_however_many_lists_they_probe(spark, monkeypatch):
    sent = []
    in_tiles = embedding_dedup.sent_to_tiles
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 100)
    monkeypatch.setattr(embedding_dedup, "sent_to_tiles", lambda *given: sent.append(in_tiles(*given)) or sent[0])
    # Vectors in all directions: no list can be left out.
    vectors = np.random.default_rng(3).normal(size=(400, 32)).tolist()
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    assert embedding_dedup.near_duplicate_vectors(frame).where("n_links = 0").count() == 400
    assert sent[0].count() <= 400 * 4 * 1.25
