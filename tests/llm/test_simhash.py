"""SimHash classes against all pairs of fingerprints."""

import random
import re

import numpy as np
import pytest
import xxhash

from revmine.llm import simhash
from revmine.llm.simhash import codewords, fingerprint, fingerprint_links, keys, simhash_classes


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes_by_all_pairs(prints):
    root = {p: p for p in prints}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 3:
                root[max(top(a), top(b))] = min(top(a), top(b))
    return {p: top(p) for p in prints}


def scattered(seed, groups, size):
    """Random fingerprints and others a few bits away from them."""
    rng = random.Random(seed)
    found = set()
    for _ in range(groups):
        centre = rng.getrandbits(64)
        found |= {centre} | {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for _ in range(size)}
    return sorted(found)


def test_codewords_are_shared_up_to_two_wrong_bits():
    rng = random.Random(1)
    for wrong in (0, 1, 2):
        one = np.array([rng.getrandbits(23) for _ in range(2_000)])
        other = one ^ np.array([sum(1 << b for b in rng.sample(range(23), wrong)) for _ in one])
        for a, b in zip(codewords(one).tolist(), codewords(other).tolist()):
            assert set(a) & set(b) - {-1}
            assert wrong == 2 or a[0] in b


def test_fingerprints_with_three_wrong_bits_share_a_key():
    rng = random.Random(2)
    one = np.array([rng.getrandbits(64) for _ in range(20_000)], dtype=np.uint64)
    other = one ^ np.array([sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3))) for _ in one], dtype=np.uint64)
    (key, place), (other_key, other_place) = keys(one), keys(other)
    shared = set(zip(key.tolist(), place.tolist())) & set(zip(other_key.tolist(), other_place.tolist()))
    assert {p for _, p in shared} == set(range(len(one)))


@pytest.mark.parametrize("most", [10_000, 3])
def test_links_connect_what_all_pairs_connect(spark, most):
    prints = scattered(3, 12, 40)
    rows = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "print long")
    links = [(r.a % 2**64, r.b % 2**64) for r in fingerprint_links(rows, most).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    expected, root = classes_by_all_pairs(prints), {p: p for p in prints}
    for _ in prints:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert root == expected


def test_classes_of_odd_rows(spark, monkeypatch):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    long = " ".join(rng.choice(words) for _ in range(3_000))
    texts = [None, "", " \n\t", "One", "one", "one two", "One\vTwo  three", long, long.upper(), long + " end", long.replace("w7 ", "w8 "),
             "x" * 5_000, "漢字 かな 漢字 かな"]
    rows = [(i if i != 8 else None, t, "x", 1) for i, t in enumerate(texts)] + [(3, "one", "x", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, print string, key int")
    got = sorted(((r.doc_id if r.doc_id is not None else -1), r.fingerprint, r.component_id) for r in simhash_classes(table).collect())
    prints = [plain_fingerprint(t) for _, t, _, _ in rows]
    root = classes_by_all_pairs(sorted(set(prints)))
    lowest = {}
    for (i, *_), p in zip(rows, prints):
        if i is not None:
            lowest[root[p]] = min(lowest.get(root[p], i), i)
    assert got == sorted((-1 if i is None else i, f"{p:016x}", lowest[root[p]]) for (i, *_), p in zip(rows, prints))
    assert simhash_classes(table.limit(0)).count() == 0
    whole = fingerprint(long)
    monkeypatch.setattr(simhash, "BLOCK_BYTES", 100)
    assert fingerprint(long) == whole == plain_fingerprint(long)
