"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where more than half of the text's shingle hashes have it set. Two fingerprints within
``BITS`` differing bits differ in at most that many of their 8 bytes, so at least ``8 - BITS`` bytes match at their
positions: the guaranteed count. An inverted index by single bytes would read lists that grow with the table, so its lists
hold the fingerprints that share two of their four pairs of bytes, which any two fingerprints with the guaranteed count do.
Along a list the matching bytes of each pair of fingerprints are tallied, pairs below the guaranteed count are dropped, and
the distance of the others is checked. What is linked is linked along a tree instead of pair by pair.

Equal texts and equal fingerprints are one node from the start. Links become groups by repeated shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claro.llm.components import components
from claro.sources.storage import require_checkpoint_dir

SHINGLE, BITS, SEED = 3, 2, 42
LOWER = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())


def fingerprint(text: str, size: int = SHINGLE) -> int:
    """SimHash of a text's word shingles; 0 for a text without words."""
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(size, len(words))
    firsts = [0, *(ends[: len(words) - size] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(firsts, ends[size - 1 :].tolist(), strict=True)]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[i : i + (1 << 16)], ">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def simhash(text: Column | str) -> Column:
    """Fingerprint of a text as a long with the same 64 bits; null counts as an empty text."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t or "") for t in texts], np.uint64).view(np.int64))

    return hashed(text)


def postings(fingerprint: Column, bits: int = BITS) -> Column:
    """The lists a fingerprint is in: for each choice of ``4 - bits`` pairs of bytes, the pairs' number and their bytes.

    ``bits`` differing bits leave that many of the four pairs untouched, so ``bits`` can be 3 at most.
    """
    if not 0 <= bits <= 3:
        raise ValueError("fingerprints are linked at 0 to 3 differing bits")
    lists = []
    for number, shared in enumerate(combinations(range(4), 4 - bits)):
        mask = sum(0xFFFF << 16 * p for p in shared)
        signed = mask - (1 << 64) if mask >> 63 else mask
        lists.append(F.struct(F.lit(number).cast("byte").alias("positions"), fingerprint.bitwiseAND(F.lit(signed)).alias("bytes")))
    return F.array(*lists)


def near(values: np.ndarray, bits: int) -> np.ndarray:
    """(smaller, larger) pairs that join all values within ``bits`` of one another into trees; values are unsorted longs.

    One value is taken at a time against the rest not yet reached, so memory stays in proportion to the list: first their
    matching bytes are tallied, then the distance of those with ``8 - bits`` matches or more is taken.
    """
    rest, links = np.unique(values), []
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            unlike = (rest ^ at).view(np.uint64)
            matches = (unlike.view(np.uint8).reshape(-1, 8) == 0).sum(1)
            close = np.flatnonzero(matches >= 8 - bits)
            close = close[np.bitwise_count(unlike[close]) <= bits]
            queue += rest[close].tolist()
            links += [(at, x) for x in rest[close].tolist()]
            rest = np.delete(rest, close)
    return np.array(links, np.int64).reshape(-1, 2)


def links(fingerprints: DataFrame, bits: int = BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints of the column ``fingerprint``, enough to connect all within ``bits``."""
    listed = fingerprints.select("fingerprint", F.explode(postings(F.col("fingerprint"), bits)).alias("list"))
    shared = (
        listed.groupBy("list")
        .agg(F.collect_list("fingerprint").alias("members"))  # they share 32 of 64 bits: most lists hold one or two
        .where(F.size("members") > 1)
    )

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [near(np.asarray(m, np.int64), bits) for m in batch["members"]]
            yield pd.DataFrame(np.concatenate(found) if found else np.zeros((0, 2), np.int64), columns=["a", "b"])

    return shared.select("members").mapInPandas(joined, "a long, b long")


def near_duplicates(documents: DataFrame, bits: int = BITS) -> DataFrame:
    """doc_id, fingerprint (a long) and component_id (the smallest doc_id of the group) of every row.

    Documents without words share the fingerprint 0 and are linked like any others. A null doc_id stays null and names no
    group unless no other id is in it. Repeated rows stay.
    """
    require_checkpoint_dir(documents.sparkSession)
    hashed = documents.select("doc_id", simhash("text").alias("fingerprint")).checkpoint()  # a few bytes for each document
    nodes = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = components(links(nodes, bits))
    led = nodes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = led.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = led.join(smallest, "component").select("fingerprint", "component_id")
    return hashed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(documents: DataFrame, bits: int = BITS) -> DataFrame:
    """The documents, with their columns, of which one of each near-duplicate group stays: the one that names it.

    Rows with the same id and text are one document.
    """
    groups = near_duplicates(documents, bits)
    leading = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    kept = documents.join(leading, documents["doc_id"].eqNullSafe(leading["doc_id"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
