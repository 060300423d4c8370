"""Packing, byte-pair codec, URL filter and derived web records."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ragline.llm import packing, warc
from ragline.llm.bpe import Codec, read_ranks
from ragline.llm.packing import SPLIT, pack, packed_sequences
from ragline.llm.url_filter import filter_urls, judge

TEXTS = ["", None, "Hello  world's\n\n\tend ", "aaaaaaaa" * 400, "日本語 ½ ²x\x85\x1c", "é!?.." * 50, "<|endoftext|> x", "word " * 5000]


def test_codec_equals_the_library_and_comes_back(spark):
    codec = Codec(spark)
    library = tiktoken.Encoding("t", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(read_ranks(codec.path))}, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "i int, text string")
    rows = docs.select("i", codec.encode(F.col("text")).alias("ids")).select("*", codec.decode(F.col("ids")).alias("back")).collect()
    for r in rows:
        text = TEXTS[r["i"]] or ""
        assert r["ids"] == library.encode_ordinary(text) and bytes(r["back"]) == text.encode()


def test_pack_is_whole_and_tight():
    rng = np.random.default_rng(4)
    lengths = rng.integers(1, 2049, 1500)
    bins, offset = pack(lengths)
    for b in np.unique(bins):
        own = np.flatnonzero(bins == b)
        own = own[np.argsort(offset[own])]
        assert offset[own].tolist() == [0, *np.cumsum(lengths[own])[:-1]] and lengths[own].sum() <= 2048
    assert len(np.unique(bins)) <= 1.01 * -(-lengths.sum() // 2048) + 1
    assert len(np.unique(pack(np.array([600, 500, 500, 400]), 1000)[0])) == 2


def test_packed_pieces_hold_the_tokens(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = packed_sequences(docs).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = [r for r in rows if r["doc_id"] == i]
        assert b"".join(bytes(r["ids"]) for r in own) == np.array(ids, "<u4").tobytes()
        assert all(r["ids_crc32"] == zlib.crc32(r["ids"]) and r["length"] == 2048 for r in own[1:])
    assert packed_sequences(docs.limit(0)).count() == 0


def test_token_ids_are_packed_where_they_are_made(spark, monkeypatch):
    """Only texts are shuffled; the largest id has no exact floating-point value."""
    monkeypatch.setattr(packing, "SHARE_BYTES", 4000)
    docs = spark.createDataFrame([(2**62 + 1, "a b"), (None, None), (None, "c"), *((i, "word " * i) for i in range(99))], "doc_id long, text string")
    packed = packed_sequences(docs)
    plan = packed._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange") == 1
    rows = packed.collect()
    assert sorted(r["doc_id"] or -1 for r in rows) == [-1, -1, -1, *range(1, 99), 2**62 + 1]
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == len(rows) and len({r["sequence_id"] >> 32 for r in rows}) > 1


def test_pieces_packed_in_turn_keep_their_order_and_number(monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 10)
    tables = [pa.table({"k": range(at, at + n), "length": [1000] * n}) for at, n in ((0, 3), (3, 40), (43, 2))]
    groups = list(packing.pack_in_turn(iter(tables), free=7))
    assert [len(g) for g in groups] == [10, 10, 10, 15]
    whole = pa.concat_tables(groups)
    assert whole.column("k").to_pylist() == list(range(45))
    assert set(whole.column("sequence_id").to_pylist()) == set(range(7, 7 + 5 + 5 + 5 + 8))


def test_longest_rule_wins_and_the_rest_is_judged(spark):
    urls = ["http://A.example.NET/en/1", "http://b.example.net/de/1?x=/en/", "https://x.org/fr/", "http://example.com/de/", "http://notexample.com/de/", "http://net", "no scheme", None, "http://h.com?a#b"]
    urls += [f"http://s{i}.example.com/de/{i}" for i in range(30)] + [f"http://t{i}.org/fr/{i}" for i in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["id"]: r for r in filter_urls(pages).collect()}
    assert [got[i]["rule"] for i in range(9)] == ["example.net/en/", "net/", "org/fr/", "example.com/de/", None, None, None, None, None]
    assert (got[0]["host"], got[0]["path"], got[8]["host"], got[8]["path"], got[7]["host"]) == ("a.example.net", "/en/1", "h.com", "", "")
    assert got[0]["verdict"] == got[2]["verdict"] == "allow" and got[1]["verdict"] == got[3]["verdict"] == "block"
    assert {r["verdict"] for r in got.values()} == {"allow", "block"}
    assert filter_urls(pages.limit(0)).count() == 0


def test_suffixes_too_rare_for_the_sample_keep_their_labels(spark):
    uses = {"abcd": (4000, 0), "abdc": (4000, 1), "acbd": (8, 0), "acdb": (8, 1)}  # same letters, so that nothing else tells them apart
    rows = [(f"http://h{i:04}.{s}/", f"h{i:04}.{s}", "/", label) for s, (n, label) in uses.items() for i in range(n)]
    labelled = spark.createDataFrame(rows, "url string, host string, path string, label int")
    new = spark.createDataFrame([(f"http://h9999.{s}/", f"h9999.{s}", "/") for s in uses], "url string, host string, path string")
    got = {r["host"].split(".")[1]: r["blocked"] for r in judge(new, labelled, train_rows=200).collect()}
    assert got == {s: label for s, (_, label) in uses.items()}


def test_derived_records_link_to_their_response():
    page = b"<html><head><title>t</title></head><body><p>One &amp; two</p><script>x()</script>three</body></html>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Own: 1\r\n\r\n" + page
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a/\r\nWARC-Payload-Digest: sha1:OWN\r\nContent-Length: {len(http)}\r\n\r\n"
    about, text = warc.derive(head.encode() + http + b"\r\n\r\n")
    assert text[5] == "One & two\nthree" and about[4] == text[4] == "sha1:OWN" and about[2] == text[2] == "<urn:uuid:1>"
    fields, block = warc.split_block(text[6])
    _, headers = warc.parse_headers(fields)
    assert warc.header(headers, "WARC-Refers-To") == "<urn:uuid:1>" and warc.header(headers, "WARC-Concurrent-To") == about[1]
    assert block[:-4] == text[5].encode() and warc.header(headers, "WARC-Block-Digest") == warc.digest(block[:-4])
    assert b"http-X-Own: 1" in about[6] and b"source-WARC-Payload-Digest: sha1:OWN" in about[6]
    assert warc.derive(None) == warc.derive(b"") == warc.derive(b"WARC/1.1\r\nWARC-Type: request\r\n\r\n") == []
