"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file.

Long texts are encoded part by part, cut only where the split pattern always ends a match: behind a letter or digit that
ASCII white space or punctuation follows. No match spans such a place and none looks back over it, so the parts have the
ids of the whole. The library cannot split very long white space, so such a run is found here and encoded as the one or
two matches that the pattern makes of it. Decoding joins the bytes of the ids and never goes through text.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claro.llm.pieces import read_vocabulary

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART = 1 << 17  # characters encoded at once, if there is a safe place to cut
SAFE = re.compile(r"[^\W_](?=[\x00-/:-@\[-`{-\x7f\u3001\u3002\uff0c])")
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # white space in Unicode
LONG_SPACE = re.compile(f"(?<![{WHITE}])[{WHITE}]{{{PART},}}")


def parts(text: str, size: int = PART) -> Iterator[str]:
    """The text in parts of about ``size`` characters, longer where no safe place comes."""
    at = 0
    while len(text) - at > size and (cut := SAFE.search(text, at + size - 1)):
        yield text[at : cut.end()]
        at = cut.end()
    if at < len(text):
        yield text[at:]


class ByteCodec:
    """Encoder and decoder of one rank file."""

    def __init__(self, ranks: bytes) -> None:
        self.ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
        self.matches = tiktoken.Encoding("matches", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        self.spaces = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=self.ranks, special_tokens={})
        self.raw = {rank: piece for piece, rank in self.ranks.items()}

    def encode(self, text: str) -> Iterator[np.ndarray]:
        """The ids of a text as arrays of little-endian unsigned 32-bit integers, part by part."""
        at = 0
        for run in LONG_SPACE.finditer(text) if len(text) >= PART else ():
            yield from self.encode_parts(text[at : run.start()])
            at = run.end() - (run.end() < len(text))  # the last space goes with what follows
            yield np.array(self.spaces.encode_ordinary(text[run.start() : at]), "<u4")
        yield from self.encode_parts(text[at:])

    def encode_parts(self, text: str) -> Iterator[np.ndarray]:
        for part in parts(text):
            yield np.array(self.matches.encode_ordinary(part), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of ids; they may end within a character."""
        return b"".join(map(self.raw.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def codec(ranks: bytes) -> ByteCodec:
    """The codec of a rank file, kept from task to task of a Python process."""
    return ByteCodec(ranks)


def encoded(text: Column | str, ranks: bytes) -> Column:
    """The ids of a text as little-endian unsigned 32-bit integers; none for a null or empty text."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(ranks)
        for texts in batches:
            yield pd.Series([b"".join(ids.tobytes() for ids in own.encode(t or "")) for t in texts], dtype=object)

    return encode(text)


def decoded(ids: Column | str, ranks: bytes) -> Column:
    """The bytes of packed ids as ``encoded`` returns them; null ids have none. Cast them to string for a text."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(ranks)
        for packed in batches:
            yield pd.Series([own.decode(np.frombuffer(x or b"", "<u4")) for x in packed], dtype=object)

    return decode(ids)


def digests(text: Column | str, ranks: bytes) -> Column:
    """Struct of the number of ids, their SHA-256 and that of the decoded bytes, both in lower-case hex.

    Ids and bytes are digested part by part, so a very long text never stands in memory a second time.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(ranks)
        for texts in batches:
            rows = []
            for text in texts:
                n, coded, back = 0, hashlib.sha256(), hashlib.sha256()
                for ids in own.encode(text or ""):
                    n += len(ids)
                    coded.update(ids.tobytes())
                    back.update(own.decode(ids))
                rows.append((n, coded.hexdigest(), back.hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)


def byte_token_digests(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Byte-level tokens of every document: their number, their digest and the digest of the decoded bytes."""
    ranks = read_vocabulary("byte_bpe_50k.tiktoken", vocabulary)
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return documents.select("doc_id", digests("text", ranks).alias("told")).select("doc_id", "told.*")
