"""Token ids against the tokenizer itself, and packed sequences put together again."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dimstore.llm import packing, queries
from dimstore.llm.byte_tokens import byte_encoding

VOCABULARY = queries.word_vocabulary(name=queries.BYTE_VOCABULARY)
LIBRARY = Tokenizer.from_str(VOCABULARY)
OWN = byte_encoding(VOCABULARY)

# Made up: white space of every kind, control characters, a special token and letters that change with their neighbours.
ODD = [" ", "  ", "\n", "\t", "\x1c", "\x1f", "\x85", "\xa0", " ", "　", "​", "'s", "'", "a", "Word", "é", "é", "日本", "7", "½", "!!",
       "<|endoftext|>", "😀", "\x00"]


@settings(max_examples=1500, deadline=None)
@given(st.one_of(st.lists(st.sampled_from(ODD), max_size=14).map("".join), st.text(max_size=30)))
def test_ids_are_those_of_the_library(text):
    assert OWN.encode(text, allowed_special="all") == LIBRARY.encode(text, add_special_tokens=False).ids


def test_place_fills_sequences():
    draw = np.random.default_rng(4)
    lengths = np.concatenate([draw.integers(1, 300, 3000), draw.integers(1, 2049, 1000), [2048, 2048, 1]])
    sequence, offset = packing.place(lengths, 2048)
    filled = np.zeros(sequence.max() + 1, np.int64)
    for i in np.lexsort((offset, sequence)):
        assert offset[i] == filled[sequence[i]]
        filled[sequence[i]] += lengths[i]
    assert filled.max() <= 2048 and len(filled) <= -(-lengths.sum() // 2048) + 2


def test_sequences_hold_every_document(spark):
    texts = [None, "", "short", "one two three " * 9, "x" * 3000, "many words " * 2000, "short"]
    docs = spark.createDataFrame([(i, t, "g") for i, t in enumerate(texts)] + [(None, "no id", None)], "doc_id long, text string, gap string")
    packed = packing.pack(packing.token_pieces(docs, VOCABULARY, length=50), size=50, group=4)
    assert packed.columns == ["doc_id", "gap", "piece", "start", "length", "token_ids", "sequence_id", "offset"]
    stored = {r.sequence_id: np.frombuffer(r.token_ids, "<u4") for r in packing.sequences(packed).collect()}
    assert max(map(len, stored.values())) <= 50
    found = {}
    for r in sorted(packed.collect(), key=lambda r: r.start):
        assert r.length == 50 or r.piece == 0
        found.setdefault(r.doc_id, []).extend(stored[r.sequence_id][r.offset:r.offset + r.length].tolist())
    texts = dict(enumerate(texts)) | {None: "no id"}
    assert found == {i: [*LIBRARY.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.token_pieces(docs, VOCABULARY)).collect() == []


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    return {r.doc_id: r.text for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text").collect()}


def test_report_over_stored_documents(spark, small_dir, documents):
    rows = queries.packed_documents(spark, small_dir).collect()
    assert {r.doc_id for r in rows} == set(documents)
    for r in rows:
        ids = [*LIBRARY.encode(documents[r.doc_id] or "", add_special_tokens=False).ids, 0][r.start:r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
