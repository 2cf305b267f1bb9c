"""Byte-level tokens against the tiktoken library, and their way back."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from claro.llm import byte_pieces
from claro.llm.pieces import read_vocabulary

ODD = [None, "", " \n\t ", "It's 12'll\r\n\n  twice twice", "a\x00b\x1cc \xa0É ﬁ 漢字。x", "word, " * 40_000, "  " * 70_000 + "end", "end" + "\n" * 140_000, "<|endoftext|>"]


@pytest.fixture(scope="module")
def codec() -> byte_pieces.ByteCodec:
    return byte_pieces.codec(read_vocabulary("byte_bpe_50k.tiktoken"))


def test_texts_cut_at_safe_places_have_the_ids_of_the_whole(codec):
    draw = random.Random(1)
    alphabet = ["a", "b", " ", "  ", "\n", "'s", "'", "1", "é", "漢", "。", "!", "\x1c", "\xa0", "\t", "_", "-", "́", " "]
    for _ in range(5000):
        text = "".join(draw.choice(alphabet) for _ in range(draw.randint(0, 40)))
        cut = list(byte_pieces.parts(text, 3))
        assert "".join(cut) == text
        assert [i for part in cut for i in codec.matches.encode_ordinary(part)] == codec.matches.encode_ordinary(text)


def test_white_space_too_long_for_the_library_is_encoded(codec):
    text = "a" + "\n" * 1_000_001 + " b"
    ids = np.concatenate(list(codec.encode(text)))
    assert codec.decode(ids) == text.encode()
    assert ids[-1] == codec.ranks[b" b"]


def test_columns_match_the_library(spark, codec):
    ranks = read_vocabulary("byte_bpe_50k.tiktoken")
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)] + [(3, ODD[3], None), (None, "no id", "")], "doc_id long, text string, n_tokens string")
    coded = rows.withColumn("ids", byte_pieces.encoded("text", ranks)).withColumn("told", byte_pieces.digests("text", ranks))
    found = coded.withColumn("back", byte_pieces.decoded("ids", ranks)).collect()
    assert len(found) == len(ODD) + 2
    for r in found:
        ids = codec.matches.encode_ordinary(r.text or "")
        packed = np.array(ids, "<u4").tobytes()
        assert r.ids == packed and r.back == (r.text or "").encode()
        assert tuple(r.told) == (len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(r.back).hexdigest())
    assert rows.limit(0).select(byte_pieces.digests("text", ranks)).count() == 0


def test_documents(spark, small, codec):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    found = byte_pieces.byte_token_digests(spark, small).collect()
    assert {r.doc_id for r in found} == texts.keys() and len(found) == len(texts)
    for r in found:
        ids = np.array(codec.matches.encode_ordinary(texts[r.doc_id] or ""), "<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
