"""Packing, token files, archives, chat text and shards: exact round trips on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyframe.llm import chat, packing, sharding, token_files, warc
from tallyframe.llm.encoding import TextEncoder, tokenizer_file
from tallyframe.llm.storage import new_folder

TEXTS = ["It's 12 of 34!!  ok", "", None, "a\t b\t  c\n\n d", "x" * 400 + " y", "Été ΣΑΣ <|endoftext|> ", "a\x1cb", "w " * 5000]
SCHEMA = "doc_id long, text string, sequence_id string"


def _docs(spark):
    # Repeated rows, a repeated id with another text, a null id, and a column that clashes with results.
    rows = [(k, text, "own") for k, text in enumerate(TEXTS)] * 2 + [(1, "other text", "own"), (None, "no id", "own")]
    return spark.createDataFrame(rows, SCHEMA), rows


@cache
def _tokenizer(file):
    tokenizer = Tokenizer.from_file(tokenizer_file(file))
    tokenizer.encode_special_tokens = True
    return tokenizer


def _ids(file, text, end):
    return np.array([*_tokenizer(file).encode(text or "", add_special_tokens=False).ids, end], "<u4").tobytes()


@pytest.mark.parametrize(("file", "keeps_space"), [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_encoder_equals_whole_text_encoding(file, keeps_space):
    encoder, letters = TextEncoder(tokenizer_file(file), keeps_space), " \n\t'sStT1é́ß!. \x1c½<|>ÀÖµİΣ\x85"
    rng = random.Random(3)
    for text in [t or "" for t in TEXTS] + ["".join(rng.choices(letters, k=12)) for _ in range(2000)]:
        assert encoder.encode(text) + b"\0\0\0\0" == _ids(file, text, 0), repr(text)


@given(st.lists(st.integers(1, 50), max_size=60))
def test_first_fit_decreasing(sizes):
    placed, bins = packing.first_fit_decreasing(sizes, 50), []
    for size, k in sorted(((s, k) for k, s in enumerate(sizes)), key=lambda x: -x[0]):
        fits = next((b for b, used in enumerate(bins) if used + size <= 50), len(bins))
        bins += [0] * (fits == len(bins))
        assert placed[k] == (fits, bins[fits])
        bins[fits] += size


def test_packed_pieces_cover_every_document(spark):
    docs, rows = _docs(spark)
    found = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1).collect()
    assert sum(r.length for r in found) == sum(len(_ids("word_bpe_49k.json", t, 1)) // 4 for _, t, _ in rows)
    ends = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0) and len(r.ids) == 4 * r.length
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048
    long = b"".join(ids for _, ids in sorted({(r.start, r.ids) for r in found if r.doc_id == 7}))
    assert long == _ids("word_bpe_49k.json", TEXTS[7], 1)
    assert packing.packed_pieces(docs.limit(0)).count() == 0


@pytest.mark.parametrize("shard_ids", [1, 250_000_000])
def test_token_files_round_trip_and_lookup(spark, shard_ids, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_IDS", shard_ids)
    docs, rows = _docs(spark)
    folder = new_folder(spark, "tokens")
    token_files.write_token_files(docs, folder, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    found = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert sorted(r.ids for r in found) == sorted(_ids("byte_bpe_50k.json", t, 2) for _, t, _ in rows)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda k: (k is not None, k))
    assert all(b.start == a.start + len(a.ids) // 4 for a, b in zip(found, found[1:]))
    keys = spark.createDataFrame([(1,), (3,), (99,)], "doc_id long")
    assert sorted(r.doc_id for r in token_files.find_documents(keys, folder).collect()) == [1, 1, 1, 3, 3]
    by_key = token_files.find_documents(docs.select("doc_id"), folder).collect()
    assert sorted(by_key, key=lambda r: r.start) == found


def test_token_files_of_an_empty_table(spark):
    docs, folder = _docs(spark)[0], new_folder(spark, "tokens")
    token_files.write_token_files(docs.limit(0), folder, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    assert token_files.read_token_files(spark, folder).count() == 0
    assert token_files.find_documents(docs, folder).count() == 0


def test_key_index_is_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, 5000))
    index = token_files.KeyIndex.build(keys)
    assert (index.find(keys) == np.arange(len(keys))).all() and (np.sort(index._slots(keys)) == np.arange(len(keys))).all()
    assert (index.find(keys + 1) == -1).mean() > 0.99


def test_archives_round_trip(spark):
    html = ["<p>é</p>", "<p>é</p>", None, "", "x" * 3_000_000, "<p>é</p>"]
    rows = [(k % 5, None if k == 3 else f"http://a/{k}\r\nX: y", text, f"r{k}") for k, text in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, row_id string")
    archives = warc.write_archives(pages, new_folder(spark, "warc"), "2024-01-01T00:00:00Z")
    found = {r.record_id.rpartition(":")[2]: r for r in warc.read_archives(archives).collect()}
    for k, text in enumerate(html):
        payload, r = (text or "").encode(), found[f"r{k}"]
        assert (r.payload_bytes, r.payload_digest, r.problem) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), None)
    assert [found[f"r{k}"].record_type for k in range(6)] == ["revisit", "response", "revisit", "response", "response", "revisit"]
    assert found["r0"].refers_to == found["r5"].refers_to == found["r1"].record_id


def test_damaged_records_are_reported():
    import zlib

    record = warc.record_bytes("urn:a", "http://a", b"hello", "WRONG", None, "2024-01-01T00:00:00Z")
    assert warc.parse_record(zlib.decompress(record, 31))[6] == "digest"


# Made-up text that resembles the template's own control strings.
@given(st.text(alphabet="<|turn:end>\\ a\n"), st.text(alphabet="<|>\\:ab"))
def test_chat_text_reads_back(text, role):
    formatted = "".join(s["text"] for s in chat.CHAT.segments(role, text) + chat.CHAT.segments("user", text))
    assert list(chat.CHAT.parse(formatted)) == [(role, text), ("user", text)]


def test_turn_order_is_checked(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "user", None), (1, 2, "assistant", "b"), (2, 0, None, "x"), (None, 0, "user", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns)
    assert {(r.conv_id, r.turn): r.problem for r in formatted.collect()} == {(1, 0): None, (1, 1): "user after user", (1, 2): None, (2, 0): "no role after the start", (None, 0): None}
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.conversation_digests(formatted).collect()} == {1: (3, 1), 2: (1, 0), None: (1, 0)}


def test_shards_move_only_to_the_new_one(spark):
    rows = [(k if k % 3 else 7, "é" * (k % 5), k) for k in range(3000)] + [(None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard long").repartition(7)
    found = sharding.assign_shards(docs).toPandas()
    assert len(found) == len(rows) and found.groupby(found.doc_id.fillna(-1))["shard"].nunique().max() == 1
    assert ((found.grown_shard == found.shard) | (found.grown_shard == 40)).all()
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert os.environ["TOKENIZER_DIR"] and sharding.assign_shards(docs.limit(0)).count() == 0
