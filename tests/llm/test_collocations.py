"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from claro.llm import collocations


def plain(rows: list[tuple[str | None, str | None]], least: int = 10, first: int = 2000) -> dict:
    texts = defaultdict(list)
    for lang, text in rows:
        texts["und" if lang is None else lang].append(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    best = {}
    for lang, own in texts.items():
        counts, n = Counter(), 0
        for piece in (p for t in own for p in re.split("[.,;:!?\n-\r]", t)):
            words = re.findall("[^ \t]+", piece)
            n += len(words)
            counts.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        absorbed = {q[i : i + 2] for q, b in frequent.items() if len(q) == 3 for i in (0, 1) if 100 * b >= 50 * counts[q[i : i + 2]]}
        scored = []
        for p, a in frequent.items():
            if p not in absorbed:
                score, _, l, r = min((10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:first], 1):
            best[lang, rank] = (phrase.decode(), -a, l, r, n, -score)
    return best


def found(documents, **options) -> dict:
    return {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in collocations.collocations(documents, **options).collect()}


@pytest.fixture(scope="module")
def rows() -> list[tuple[str | None, str | None]]:
    draw = random.Random(3)
    words = ["the", "The", "of", "tea", "É", "milk", "a\x85b", "x", "y\xa0", ",", ". ", "\n", "\t", "!"]
    made = [(draw.choice(["en", "fr", None, ""]), " ".join(draw.choice(words) for _ in range(draw.randint(0, 200)))) for _ in range(150)]
    return [*made, made[0], ("en", None), ("en", ""), ("de", "once"), ("fr", "over and " * 400)]


def test_equal_to_a_plain_count(spark, rows):
    documents = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, phrase string").repartition(5)
    assert found(documents) == plain(rows)
    assert found(documents, least=3, first=7) == plain(rows, 3, 7)
    assert found(documents.limit(0)) == {}


def test_blocks_and_long_texts_do_not_change_counts(spark, rows):
    """Texts go through blocks of 37 words and are split at every 50th byte; tasks run in this process."""
    parts = 4

    def suffixes() -> Counter:
        counts, block = Counter(), collocations.Block(parts)
        for lang, text in rows:
            before = []
            for words in collocations.split(text or "", 50):
                block.add(lang or "", before + words)
                before = []
                if block.held >= 37:
                    goes_on = words[-1] != collocations.END
                    before = block.last_words() if goes_on else []
                    counts.update(told(block.suffixes(goes_on)))
                    block = collocations.Block(parts)
        counts.update(told(block.suffixes()))
        return counts

    def told(blocks) -> Counter:
        every = Counter()
        for lang, _, words, counts in blocks:
            fields = words.split(b" ")
            for i, n in enumerate(counts.tolist()):
                every[lang, *fields[3 * i : 3 * i + 3]] += n
        return every

    whole = collocations.Block(parts)
    for lang, text in rows:
        for words in collocations.split(text or ""):
            whole.add(lang or "", words)
    assert suffixes() == told(whole.suffixes())


def test_scores_beyond_64_bits_are_exact(spark):
    a, l, r = 9_007_199_254_740_993, 9_007_199_254_740_997, 9_007_199_254_740_999
    rows = spark.createDataFrame([(a, l, r)], "a long, l long, r long")
    assert rows.select(collocations.score(rows.a, rows.l, rows.r)).first()[0] == 10**6 * a * a // (l * r)
