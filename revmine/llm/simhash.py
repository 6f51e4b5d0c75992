"""Near-duplicate texts by SimHash fingerprints, found through Golay codewords.

A fingerprint bit is set if more than half of the hashes of a text's three-word shingles have it.
Fingerprints link when they differ in at most three of their 64 bits.

The bits are cut into segments of 22, 21 and 21. The binary Golay code has a codeword within three
bits of every 23-bit word. The codewords within four bits of a segment, one or six of them, are
its keys: segments that differ in at most two bits have one in common, as a word between them is
within three bits of some codeword. Three wrong bits fall on the segments in one of two ways:

* Some segment has none, and the next one has at most two. Were there three, all others would be
  without, and the segment after the next would do. The key is the one segment and a codeword of
  the next.
* Each segment has one. The key is a codeword of the first two segments, where one text gives its
  nearest and the other one all of them, and that half of the third without the wrong bit.

Texts with equal fingerprints take part once. Every fingerprint has about 35 keys of 31 to 45 bits,
so that unrelated texts hardly meet. Rows with equal keys are compared as they stream by in sorted
order, and only links that join two groups are passed on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from revmine.llm.tables import components, documents, id_and_text
from revmine.llm.text import BLOCK_BYTES
from revmine.session import materialize

SHINGLE_WORDS = 3
SEED = 42
MOST_BITS = 3
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MOST_COMPARED = 10_000
_GAP = re.compile(rb"[\x20\x09-\x0d]")
_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the binary Golay code


def _chunks(text: bytes) -> Iterator[list[bytes]]:
    """A text's words in lists of about one block, each beginning with the last words of the one before."""
    kept: list[bytes] = []
    lo = 0
    while lo < len(text):
        gap = _GAP.search(text, lo + BLOCK_BYTES)
        hi = gap.start() if gap else len(text)
        words = kept + text[lo:hi].split()
        yield words
        kept, lo = words[-(SHINGLE_WORDS - 1):], hi


def fingerprint(text: str | None) -> int:
    """The 64-bit SimHash of a text; 0 without words."""
    lowered = (text or "").encode().lower()
    ones, total, words = np.zeros(64, dtype=np.int64), 0, []
    for words in _chunks(lowered):
        shingles = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE_WORDS))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8")
        if len(hashes):
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            total += len(hashes)
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(t.as_py()) for t in batch.column("text")], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "print"])


@lru_cache(maxsize=1)
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits, and by remainder the wrong bits of each codeword within four bits."""
    remainder = np.arange(1 << 12, dtype=np.int64) << 11
    for bit in range(22, 10, -1):
        remainder ^= np.where(remainder >> bit & 1, _GENERATOR << (bit - 11), 0)
    wrong = np.full((1 << 11, 6), -1, dtype=np.int64)
    filled = np.zeros(1 << 11, dtype=np.int64)
    for size in range(5):
        for bits in combinations(range(23), size):
            word = sum(1 << b for b in bits)
            at = remainder[word >> 11] ^ (word & 2047)
            wrong[at, filled[at]] = word
            filled[at] += 1
    return remainder, wrong


def codewords(segments: np.ndarray) -> np.ndarray:
    """Numbers of the codewords within four bits of each segment, the nearest first; -1 fills up to six."""
    remainder, wrong = _golay()
    segments = segments.astype(np.int64)
    errors = wrong[remainder[segments >> 11] ^ (segments & 2047)]
    return np.where(errors < 0, -1, (segments[:, None] ^ errors) >> 11)


def keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of 64-bit fingerprints, and the place of each key's fingerprint."""
    parts = [(prints >> np.uint64(lo) & np.uint64((1 << size) - 1)).astype(np.int64) for lo, size in SEGMENTS]
    codes = [codewords(p) for p in parts]
    found = [np.where(codes[(i + 1) % 3] < 0, -1, i << 60 | parts[i][:, None] << 12 | codes[(i + 1) % 3]) for i in range(3)]
    first, second = codes[:2]
    both = np.concatenate((np.where(second < 0, -1, first[:, :1] << 12 | second),
                           np.where(first < 0, -1, first << 12 | second[:, :1])[:, 1:]), axis=1)
    for half, kept in enumerate((parts[2] & 1023, parts[2] >> 10)):
        found.append(np.where(both < 0, -1, (3 + half) << 60 | kept[:, None] << 24 | both))
    table = np.concatenate(found, axis=1)
    place, column = np.nonzero(table >= 0)
    return table[place, column], place


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column("print").to_numpy()
        key, place = keys(column.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(column[place])], ["key", "print"])


def _join_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != (further := root[root])).any():
            root = further
    return root


def _close(key: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of linked rows with equal keys, enough to connect what is connected. Rows are sorted by key."""
    a, b = [], []
    at, root = np.arange(len(key)), np.arange(len(key))
    for step in range(1, len(key)):
        at = at[:np.searchsorted(at, len(key) - step)]
        at = at[key[at] == key[at + step]]
        if not len(at):
            break
        near = at[root[at] != root[at + step]]
        near = near[np.bitwise_count((prints[near] ^ prints[near + step]).view(np.uint64)) <= MOST_BITS]
        if len(near):
            root = _join_groups(root, near, near + step)
            a.append(near)
            b.append(near + step)
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def _compare(most: int | None):
    """Links among rows with equal keys, which come in sorted order.

    Of a key with more than ``most`` rows, every ``most`` are compared among themselves and passed
    on with the number of their part, so that parts can be compared elsewhere.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, prints, part = np.zeros(0, np.int64), np.zeros(0, np.int64), 0

        def links(rows: slice) -> tuple:
            a, b = _close(key[rows], prints[rows])
            return prints[rows][a], prints[rows][b], np.full(len(a), -1), np.zeros(len(a), np.int64)

        def out(*parts: tuple) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], ["a", "b", "part", "key"])

        for batch in batches:
            key, prints = (np.concatenate((old, batch.column(c).to_numpy())) for old, c in ((key, "key"), (prints, "print")))
            last = int(np.searchsorted(key, key[-1])) if len(key) else 0
            if last:
                if part:  # the key that was passed on in parts ends in this batch
                    end = int(np.searchsorted(key, key[0], side="right"))
                    yield out(links(slice(0, end)), (prints[:end], prints[:end], np.full(end, part), key[:end]))
                    key, prints, last, part = key[end:], prints[end:], last - end, 0
                yield out(links(slice(0, last)))
                key, prints = key[last:], prints[last:]
            while most and len(key) > most:
                yield out(links(slice(0, most)), (prints[:most], prints[:most], np.full(most, part), key[:most]))
                key, prints, part = key[most:], prints[most:], part + 1
        if len(key):
            rest = len(key) if part else 0
            yield out(links(slice(0, None)), (prints[:rest], prints[:rest], np.full(rest, part), key[:rest]))
    return run


def fingerprint_links(prints: DataFrame, most_compared: int = MOST_COMPARED) -> DataFrame:
    """Links (a, b) that connect all fingerprints (``print``, distinct) that differ in three bits or fewer."""
    def compare(rows: DataFrame, most: int | None) -> DataFrame:
        found = (rows.repartition("key").sortWithinPartitions("key", "print")
                 .mapInArrow(_compare(most), "a long, b long, part long, key long"))
        return materialize(found, "compared")

    compared = compare(prints.mapInArrow(_keyed, "key long, print long"), most_compared)
    links = compared.where("part < 0").select("a", "b")
    parted = compared.where("part >= 0")
    if parted.isEmpty():
        return links
    last = parted.groupBy("key").agg(F.max("part").alias("last"))
    pairs = (parted.join(last, "key").withColumn("other", F.explode(F.sequence(F.lit(0), "last"))).where("other <> part")
             .select(F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("key"), F.col("a").alias("print")))
    return links.union(compare(pairs, None).select("a", "b"))


def simhash_classes(docs: DataFrame, most_compared: int = MOST_COMPARED) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    ``component_id`` is the smallest doc_id that links lead to, the row's own included. Null texts and
    those without words have fingerprint 0 and link like others. Rows with a null or repeated doc_id
    take part as rows of their own; a class whose ids are all null has a null component_id.
    """
    prints = materialize(id_and_text(docs).mapInArrow(_fingerprints, "doc_id long, print long"), "fingerprints")
    lowest = prints.groupBy("print").agg(F.min("doc_id").alias("doc_id"))
    labels = components(fingerprint_links(lowest.select("print"), most_compared))
    classes = materialize(lowest.join(labels, lowest["print"] == labels["node"], "left")
                          .select("print", "doc_id", F.coalesce("root", "print").alias("class")), "classes")
    reached = classes.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    found = classes.join(reached, "class").select("print", "component_id")
    return prints.join(found, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document of the collection."""
    return simhash_classes(documents(spark, data_dir))
