"""SentencePiece encoding and decoding for merge-type vocabularies.

A text becomes single characters; the adjacent pair whose joint piece has the best score is merged first, the leftmost on
a tie, until no pair forms a piece. No piece holds a character before a space, a line feed or (after a letter) most
punctuation, so merges never reach over these places: the text is worked on in the runs between them, and each distinct
run is merged once per Python process. Every distinct run is also encoded by the sentencepiece library; runs on which the
two disagree are counted in the result.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
MARKS = ".,!?*#$%&|;:)"
CACHE_BYTES = 64 << 20  # of the runs a Python process remembers
RUN_BYTES = 200  # what a remembered run takes besides its characters and ids
BLOCK_RUNS = 50_000  # runs looked up at once


class PieceCodec:
    """Encoder and decoder of one vocabulary, with the runs it has met."""

    def __init__(self, model: bytes) -> None:
        self.library = lib = SentencePieceProcessor(model_proto=model)
        every = range(lib.get_piece_size())
        text = [lib.id_to_piece(i) for i in every]
        self.raw = [
            b"" if lib.is_control(i) else bytes([int(p[3:5], 16)]) if lib.is_byte(i) else p.replace(SPACE, " ").encode()
            for i, p in zip(every, text, strict=True)
        ]
        self.byte_ids = {self.raw[i][0]: i for i in every if lib.is_byte(i)}
        plain = [i for i in every if not (lib.is_control(i) or lib.is_byte(i) or lib.is_unknown(i) or lib.is_unused(i))]
        self.ids = {text[i].replace(SPACE, " "): i for i in plain}
        self.rank = {text[i].replace(SPACE, " "): -lib.get_score(i) for i in plain}
        if any(re.search("[^ ] |.\n|\n.", p, re.S) for p in self.ids):
            raise ValueError("pieces of this vocabulary reach over spaces or line feeds")
        marks = "".join(re.escape(m) for m in MARKS if not any(re.search(f"[{LETTERS}]{re.escape(m)}", p) for p in self.ids))
        self.run = re.compile(f" +[{LETTERS}]+(?=[ \n{marks}])| +[^ \n]*|[\n{marks}][^ \n]*")
        self.runs: dict[str, bytes] = {}
        self.cached = 0
        self.differing: set[str] = set()

    def merge(self, run: str) -> list[int]:
        """Ids of one run, by the score-ordered agenda of adjacent pairs."""
        symbols: list[str] = list(run)
        n, rank = len(symbols), self.rank
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(rank[p], i, p) for i in range(n - 1) if (p := symbols[i] + symbols[i + 1]) in rank]
        heapq.heapify(agenda)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            if right >= n or not symbols[left] or symbols[left] + symbols[right] != pair:
                continue  # one of the two has been merged meanwhile
            symbols[left], symbols[right] = pair, ""
            after[left] = then = after[right]
            if then < n:
                before[then] = left
                if (p := pair + symbols[then]) in rank:
                    heapq.heappush(agenda, (rank[p], left, p))
            if (first := before[left]) >= 0 and (p := symbols[first] + pair) in rank:
                heapq.heappush(agenda, (rank[p], first, p))
        found: list[int] = []
        for symbol in filter(None, symbols):
            if symbol in self.ids:
                found.append(self.ids[symbol])
            elif self.byte_ids:
                found += [self.byte_ids[b] for b in symbol.encode()]
            elif found[-1:] != [self.library.unk_id()]:
                found.append(self.library.unk_id())
        return found

    def learn(self, runs: set[str]) -> None:
        """Merge new runs and hold each against the library, which puts a space before any text.

        A run that doesn't begin with a space is given to it behind the letter a, a piece of its own there.
        """
        order = list(runs - {" "})
        theirs = self.library.encode([r[1:] if r[0] == " " else "a" + r for r in order], num_threads=1)
        for run, ids in zip(order, theirs, strict=True):
            own = self.merge(run)
            if own != (ids if run[0] == " " else ids[1:]):
                self.differing.add(run)
            self.runs[run] = array("I", own).tobytes()
            self.cached += RUN_BYTES + 4 * len(run) + 4 * len(own)
        self.runs[" "] = array("I", self.merge(" ")).tobytes()

    def split(self, text: str) -> Iterator[list[str]]:
        """The runs of a text, in blocks."""
        spaced = " " + text.replace(SPACE, " ")
        if len(spaced) <= BLOCK_RUNS:
            yield self.run.findall(spaced)
            return
        found = (m[0] for m in self.run.finditer(spaced))
        while block := list(islice(found, BLOCK_RUNS)):
            yield block

    def encode(self, texts: list[str]) -> list[tuple[bytes, int]]:
        """For each text its ids as little-endian 32-bit integers, and how many runs the library encodes otherwise.

        Runs are learnt for many texts at once, and forgotten as soon as they take more than ``CACHE_BYTES``.
        """
        done: list[list[bytes]] = [[] for _ in texts]
        differing = [0] * len(texts)
        waiting: list[tuple[int, list[str]]] = []

        def look_up() -> None:
            if self.cached > CACHE_BYTES:
                self.runs.clear()
                self.differing.clear()
                self.cached = 0
            self.learn(set().union(*(runs for _, runs in waiting)).difference(self.runs))
            for i, runs in waiting:
                done[i].append(b"".join(map(self.runs.__getitem__, runs)))
                differing[i] += sum(r in self.differing for r in runs) if self.differing else 0
            waiting.clear()

        held = 0
        for i, text in enumerate(texts):
            for block in self.split(text) if text else ():
                waiting.append((i, block))
                held += len(block)
                if held >= BLOCK_RUNS:
                    look_up()
                    held = 0
        look_up()
        return [(b"".join(ids), n) for ids, n in zip(done, differing, strict=True)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; begin, end and other control ids have none."""
        return b"".join(map(self.raw.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=1)
def codec(model: bytes) -> PieceCodec:
    """The codec of a vocabulary, kept with its runs from task to task of a Python process."""
    return PieceCodec(model)


def coded(own: PieceCodec, texts: pd.Series, add_begin: bool, add_end: bool) -> Iterator[tuple[bytes, int]]:
    """Packed ids and differing runs of each text, with the begin and end ids asked for."""
    first = np.array([own.library.bos_id()] * add_begin, "<u4").tobytes()
    last = np.array([own.library.eos_id()] * add_end, "<u4").tobytes()
    for i in range(0, len(texts), 200):
        for ids, differing in own.encode(texts.iloc[i : i + 200].fillna("").tolist()):
            yield first + ids + last, differing


def encoded(text: Column | str, model: bytes, add_begin: bool = False, add_end: bool = False) -> Column:
    """Struct of ``ids`` (little-endian unsigned 32-bit integers) and ``differing`` (runs the library encodes otherwise).

    Null and empty texts have no ids besides the begin and end ids asked for.
    """

    @F.pandas_udf("ids binary, differing long")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(model)
        for texts in batches:
            yield pd.DataFrame(list(coded(own, texts, add_begin, add_end)), columns=["ids", "differing"])

    return encode(text)


def decoded(ids: Column | str, model: bytes) -> Column:
    """The text of packed ids as ``encoded`` returns them; null ids give an empty text."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(model)
        for packed in batches:
            yield pd.Series([own.decode(np.frombuffer(x or b"", "<u4")) for x in packed], dtype=object)

    return decode(ids)


def digests(text: Column | str, model: bytes, add_begin: bool = False, add_end: bool = False) -> Column:
    """Struct of the number of ids, their SHA-256, that of the decoded text (lower-case hex) and the differing runs.

    Encoding, decoding and digesting share one Python stage, so a core needs one worker and ids never leave it.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string, runs_differing long")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(model)
        for texts in batches:
            rows = [
                (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(own.decode(np.frombuffer(ids, "<u4")).encode()).hexdigest(), differing)
                for ids, differing in coded(own, texts, add_begin, add_end)
            ]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", "runs_differing"])

    return digest(text)


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file of ``folder``, which defaults to the one that TOKENIZER_DIR names; tasks get its content."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_digests(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document with begin and end ids: their number, their digest and the digest of the decoded text."""
    model = read_vocabulary("piece_bpe_32k.model", vocabulary)
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return documents.select("doc_id", digests("text", model, add_begin=True, add_end=True).alias("told")).select("doc_id", "told.*")
