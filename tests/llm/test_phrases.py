"""Phrases against plain counting, and filters against the n-grams they store."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from revmine.llm import phrases
from revmine.llm.phrases import collocations, load, numbers, pack, permute, store, unpack


def plain(rows, least, top):
    out = []
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    for lang in {l or "und" for _, l in rows}:
        f, n = Counter(), 0
        for text, other in rows:
            if (other or "und") == lang:
                for piece in re.split("[.,;:!?\n-\r]", lower(text)):
                    w = re.findall("[^ \t]+", piece)
                    n += len(w)
                    f.update(tuple(w[i:i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
        found = {g: a for g, a in f.items() if len(g) > 1 and a >= least}
        gone = {g[i:i + 2] for g, a in found.items() if len(g) == 3 for i in (0, 1) if 2 * a >= f[g[i:i + 2]]}
        ranked = []
        for g, a in found.items():
            if g not in gone:
                score, k = min((1_000_000 * a * a // (f[g[:k]] * f[g[k:]]), k) for k in range(1, len(g)))
                ranked.append((-score, -a, " ".join(g).encode(), f[g[:k]], f[g[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def alike():
    """Two made-up words whose keys share all the bits that number a word."""
    words = [f"w{i}" for i in range(4_000_000)]
    text = pa.RecordBatch.from_pydict({"text": [" ".join(words)], "lang": ["en"]})
    number = numbers(phrases._words(text)[0], np.zeros(0, np.uint64))
    order = np.argsort(number)
    at = np.flatnonzero(np.diff(number[order]) == 0)[0]
    return words[order[at]], words[order[at + 1]]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    words = [*alike(), "the", "The", "of", "new", "york", "city", "straße", "ÉTÉ", "漢字", "a-b", "x" * 300]
    weights = [3, 2, 9, 2, 6, 3, 3, 3, 1, 1, 1, 1, 1]
    marks = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\x0b", ";", " ! "]
    text = lambda n: "".join(w + rng.choice(marks) for w in rng.choices(words, weights, k=n))
    return [(text(rng.choice([1, 5, 40, 200])), rng.choice(["en", "en", "de", None])) for _ in range(150)] + [
        (None, "en"), ("", "fr"), (" . ", None), ("new york city " * 400, "en")]


@pytest.mark.parametrize("least,top,grams,fan_bits", [(10, 2_000, 1 << 21, 8), (3, 7, 300, 2)])
def test_phrases_equal_plain_counting(spark, rows, least, top, grams, fan_bits):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, word string, n int").repartition(5)
    got = sorted(tuple(r) for r in collocations(table, least, top, grams, fan_bits).collect())
    assert got == plain(rows, least, top)
    assert len(got) > 20


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


@pytest.mark.parametrize("size", [2, 3])
def test_filters_lose_nothing(size):
    rng = np.random.default_rng(7)
    words = [rng.integers(0, 1 << 42, 5_000, dtype=np.uint64) for _ in range(size)]
    keys = permute(*pack(words), size)
    assert all((a == b).all() for a, b in zip(words, unpack(*permute(*keys, size, back=True), size)))
    order = np.lexsort(keys[::-1])
    high, low, counts = keys[0][order], keys[1][order], rng.integers(1, 1_000, len(order))
    back = [load(r, size, 3) for r in store(high, low, counts, size, 3, 1).to_pylist()]
    assert len(back) == 8
    assert all((np.concatenate(a) == b).all() for a, b in zip(zip(*back), (high, low, counts)))
