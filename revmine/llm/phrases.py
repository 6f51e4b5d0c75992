"""Phrases of two or three words that occur together more often than their parts would suggest.

Words are counted first. Those that may belong to a phrase are numbered, and the numbers of the words
of an n-gram are packed into one key, which an invertible permutation spreads evenly. A *counting
quotient filter* stores a set of such keys in order: a key's first bits, the quotient, are implied by
how many keys have each quotient, and the remainder is stored in full, next to a counter of one
byte, or eight where that is too small. Nothing is lost, and filters merge by sorting.

Every task makes filters of a bounded number of n-grams and sends them out in 256 ranges. Ranges are
merged 256 filters at a time, and cut into 256 finer ranges as long as more filters are left. So the
number of rows grows with the input only.

N-grams of three words are counted only where both pairs inside them are frequent enough. Bloom filters
of a fixed size tell; what they let through by mistake costs time but changes nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from revmine.llm.tables import documents, key_filter, may_hold
from revmine.llm.text import SPACES, mix, slices, text_bytes, word_hashes
from revmine.session import materialize

LEAST = 10
TOP = 2_000
WORD_BITS = 42
FAN_BITS = 8
GRAMS = 1 << 21  # n-grams in one filter, and about as many in a merged range
_FILTER = "range long, filter long, quotient_bits int, runs binary, high binary, low binary, small binary, large binary"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ENDS = _LOWER.copy()
_ENDS[list(b".,;:!?\n\v\f\r")] = 10


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Keys of all words, their texts' and pieces' numbers, where they begin and end, and all bytes.

    A key is a hash of language and word.
    """
    data, offsets = text_bytes(batch.column("text"))
    plain = _ENDS[data]
    hashes, start, bounds = word_hashes(plain, offsets)
    owner = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
    seeds = np.array([xxhash.xxh64_intdigest(name) for name in batch.column("lang").to_pylist()], dtype=np.uint64)
    gaps = np.append(np.flatnonzero(SPACES[plain]), len(plain))
    end = np.minimum(gaps[np.searchsorted(gaps, start)], offsets[owner + 1])
    piece = np.cumsum(plain == 10)[start] + owner if len(start) else owner
    with np.errstate(over="ignore"):
        return mix(hashes + seeds[owner]), owner, piece, start, end, data


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        key, owner, _, start, end, data = _words(batch)
        key, first, counts = np.unique(key, return_index=True, return_counts=True)
        start, size = start[first], (end - start)[first]
        bounds = np.concatenate(([0], np.cumsum(size)))
        letters = _LOWER[data[np.repeat(start - bounds[:-1], size) + np.arange(bounds[-1])]]
        words = pa.LargeStringArray.from_buffers(len(key), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(letters)).cast(pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(owner[first])), words, pa.array(key.view(np.int64)), pa.array(counts)],
                                         ["lang", "word", "key", "n"])


def numbers(keys: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """The number of each word: the upper bits of its key or, for keys that share those, a place in ``shared``."""
    found = keys >> np.uint64(65 - WORD_BITS)
    if len(shared):
        at = np.minimum(np.searchsorted(shared, keys), len(shared) - 1)
        found = np.where(shared[at] == keys, np.uint64(1 << (WORD_BITS - 1)) + at.astype(np.uint64), found)
    return found


def pack(words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of n-grams of two or three numbered words, as an upper and a lower half of equally many bits."""
    if len(words) == 2:
        return words[0], words[1]
    middle = np.uint64(WORD_BITS // 2)
    return words[0] << middle | words[1] >> middle, (words[1] & np.uint64((1 << WORD_BITS // 2) - 1)) << np.uint64(WORD_BITS) | words[2]


def unpack(high: np.ndarray, low: np.ndarray, size: int) -> list[np.ndarray]:
    if size == 2:
        return [high, low]
    middle, whole = np.uint64(WORD_BITS // 2), np.uint64(WORD_BITS)
    part = np.uint64((1 << WORD_BITS // 2) - 1)
    return [high >> middle, (high & part) << middle | low >> whole, low & np.uint64((1 << WORD_BITS) - 1)]


def permute(high: np.ndarray, low: np.ndarray, size: int, back: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Spread keys evenly: each half in turn is changed by a hash of the other one. ``back`` undoes it."""
    mask = np.uint64((1 << WORD_BITS // 2 * size) - 1)
    halves = [high, low]
    for turn in (2, 1, 0) if back else (0, 1, 2):
        halves[turn % 2] = halves[turn % 2] ^ mix(halves[1 - turn % 2] + np.uint64(turn + 1)) & mask
    return halves[0], halves[1]


def _sum_equal(high: np.ndarray, low: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((low, high))
    high, low, counts = high[order], low[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])))) if len(high) else order
    return high[first], low[first], np.add.reduceat(counts, first) if len(first) else counts


def _narrow(values: np.ndarray, bits: int) -> bytes:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-bits // 8)].tobytes()


def _widen(raw: bytes, bits: int, n: int) -> np.ndarray:
    wide = np.zeros((n, 8), dtype=np.uint8)
    wide[:, :-(-bits // 8)] = np.frombuffer(raw, dtype=np.uint8).reshape(n, -1) if n else 0
    return wide.view("<u8").ravel()


def store(high: np.ndarray, low: np.ndarray, counts: np.ndarray, size: int, range_bits: int, number: int) -> pa.RecordBatch:
    """Sorted distinct permuted keys and their counts as filters, one row for every range of keys that has any."""
    half, rows = WORD_BITS // 2 * size, []
    ranges = high >> np.uint64(half - range_bits)
    cuts = np.flatnonzero(np.concatenate(([True], ranges[1:] != ranges[:-1], [True]))).tolist() if len(high) else []
    for lo, hi in zip(cuts, cuts[1:]):
        bits = min((hi - lo).bit_length() - 1, half - range_bits)
        rest = half - range_bits - bits
        runs = np.bincount((high[lo:hi] >> np.uint64(rest) & np.uint64((1 << bits) - 1)).astype(np.int64), minlength=1 << bits)
        n = counts[lo:hi]
        rows.append((int(ranges[lo]), number, bits, runs.astype(np.min_scalar_type(runs.max())).tobytes(),
                     _narrow(high[lo:hi] & np.uint64((1 << rest) - 1), rest), _narrow(low[lo:hi], half),
                     np.where(n < 256, n, 0).astype(np.uint8).tobytes(), n[n >= 256].astype("<i8").tobytes()))
    kinds = [pa.int64(), pa.int64(), pa.int32(), *[pa.binary()] * 5]
    names = ["range", "filter", "quotient_bits", "runs", "high", "low", "small", "large"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 8, kinds)], names)


def load(row: dict, size: int, range_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Permuted keys and counts of one row that :func:`store` made."""
    half, bits = WORD_BITS // 2 * size, row["quotient_bits"]
    rest, n = half - range_bits - bits, len(row["small"])
    runs = np.frombuffer(row["runs"], dtype=f"u{len(row['runs']) >> bits}")
    quotient = np.repeat(np.arange(1 << bits, dtype=np.uint64), runs)
    high = (np.uint64(row["range"]) << np.uint64(bits) | quotient) << np.uint64(rest) | _widen(row["high"], rest, n)
    counts = np.frombuffer(row["small"], dtype=np.uint8).astype(np.int64)
    counts[counts == 0] = np.frombuffer(row["large"], dtype="<i8")
    return high, _widen(row["low"], half, n), counts


def _pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return mix(mix(first) + second).view(np.int64)


def _make_filters(size: int, shared: np.ndarray, may_count, grams: int, fan_bits: int):
    """Filters of the n-grams of ``size`` words, without those that can't be frequent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_filter, pairs_filter = may_count.value
        waiting, total, made = [], 0, 0

        def out() -> pa.RecordBatch:
            high, low = (np.concatenate(x) for x in zip(*waiting))
            number = int(mix(np.array([int(high[0]) + made], dtype=np.uint64))[0] >> np.uint64(1))
            return store(*_sum_equal(high, low, np.ones(len(high), np.int64)), size, fan_bits, number)

        for batch in slices(batches):
            key, _, piece, *_ = _words(batch)
            known, number = may_hold(words_filter, key.view(np.int64)), numbers(key, shared)
            pair = (piece[1:] == piece[:-1]) & known[1:] & known[:-1]
            if size == 3:
                pair[pair] = may_hold(pairs_filter, _pair_key(number[:-1][pair], number[1:][pair]))
                pair = pair[1:] & pair[:-1]
            at = np.flatnonzero(pair)
            if len(at):
                waiting.append(permute(*pack([number[at + i] for i in range(size)]), size))
                total += len(at)
            if total >= grams:
                yield out()
                waiting, total, made = [], 0, made + 1
        if waiting:
            yield out()
    return run


def _merge(size: int, range_bits: int, finer_bits: int, least: int):
    """Merge a range of several filters, into finer ranges or else into the n-grams that occur ``least`` times."""
    def run(group: pa.Table) -> pa.Table:
        high, low, counts = _sum_equal(*(np.concatenate(x) for x in zip(*(load(r, size, range_bits) for r in group.to_pylist()))))
        if finer_bits:
            return pa.Table.from_batches([store(high, low, counts, size, range_bits + finer_bits, group.column("filter")[0].as_py())])
        often = counts >= least
        words = unpack(*permute(high[often], low[often], size, back=True), size)
        return pa.table([*(w.view(np.int64) for w in words), _pair_key(words[0], words[1]), counts[often]],
                        names=[*(f"w{i + 1}" for i in range(size)), "key", "n"])
    return run


def frequent_grams(texts: DataFrame, size: int, shared: np.ndarray, filters: list[np.ndarray | None], total: int, least: int,
                   grams: int = GRAMS, fan_bits: int = FAN_BITS) -> DataFrame:
    """Word numbers ``w1``, ``w2`` (``w3``) and count ``n`` of every n-gram that occurs ``least`` times, and the ``key`` of its first pair.

    ``total`` is the number of words in ``texts``.
    """
    may_count = texts.sparkSession.sparkContext.broadcast(filters)
    levels = max(1, math.ceil(math.log2(max(total / grams, 1)) / fan_bits))
    rows = texts.mapInArrow(_make_filters(size, shared, may_count, grams, fan_bits), _FILTER)
    words = "".join(f"w{i + 1} long, " for i in range(size))
    for level in range(1, levels + 1):
        last = level == levels
        rows = rows.groupBy("range", F.pmod("filter", F.lit(1 << fan_bits * (levels - level)))).applyInArrow(
            _merge(size, fan_bits * level, 0 if last else fan_bits, least), f"{words}key long, n long" if last else _FILTER)
    return materialize(rows, "grams")


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP, grams: int = GRAMS, fan_bits: int = FAN_BITS) -> DataFrame:
    """The ``top`` phrases of each ``lang`` (null: ``und``), best first.

    Punctuation and line breaks end a piece of text; phrases lie within one. A-Z count as lower case.
    ``a`` is the phrase's count, at least ``least``; ``l`` and ``r`` are those of the parts at its weakest
    cut and ``n`` the language's words. ``score`` is 1,000,000 a² / (l r), rounded down. A phrase goes if
    a longer one that holds it has at least half its count. Null texts count as empty. Two words of
    one language are taken to differ in their 64-bit hashes.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("text"), F.lit("")).alias("text"), F.coalesce(F.col("lang"), F.lit("und")).alias("lang"))
    words = materialize(texts.mapInArrow(_count_words, "lang string, word string, key long, n long")
                        .groupBy("lang", "word", "key").agg(F.sum("n").alias("n")), "words")
    totals = materialize(words.groupBy("lang").agg(F.sum("n").alias("total")), "totals")
    number = F.shiftrightunsigned("key", 65 - WORD_BITS)
    again = words.groupBy(number.alias("number")).agg(F.count("*").alias("words")).where("words > 1")
    keys = words.join(again, number == F.col("number"), "left_semi").select("key").toArrow().column(0)  # words² / 2**42 of them
    shared = np.unique(keys.to_numpy().view(np.uint64))
    often = words.where(F.col("n") >= least)
    places = spark.createDataFrame([(int(k), (1 << (WORD_BITS - 1)) + i) for i, k in enumerate(shared.view(np.int64))], "key long, place long")
    often = materialize(often.join(places, "key", "left").select("lang", "word", "key", "n", F.coalesce("place", number).alias("id")), "words")
    total = totals.agg(F.sum("total")).first()[0] or 0

    known = [key_filter(often, "key"), None]
    pairs = frequent_grams(texts, 2, shared, known, total, least, grams, fan_bits)
    known[1] = key_filter(pairs, "key")
    triples = frequent_grams(texts, 3, shared, known, total, least, grams, fan_bits)

    def word(place: int) -> DataFrame:
        return often.select(F.col("id").alias(f"w{place}"), F.col("lang").alias(f"lang{place}"), F.col("word").alias(f"word{place}"), F.col("n").alias(f"n{place}"))

    def score(left: str, right: str) -> str:
        whole = "cast(a as decimal(19, 0))"
        return f"(1000000 * {whole} * {whole}) div (cast({left} as decimal(19, 0)) * cast({right} as decimal(19, 0)))"

    inside = triples.select(F.explode(F.array(F.struct("w1", "w2", "n"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2"), "n"))).alias("x"))
    holders = inside.groupBy("x.w1", "x.w2").agg(F.max("x.n").alias("longer"))
    two = (pairs.withColumnRenamed("n", "a").join(holders, ["w1", "w2"], "left").where("longer is null or 2 * longer < a")
           .join(word(1), "w1").join(word(2), "w2")
           .select(F.col("lang1").alias("lang"), F.concat_ws(" ", "word1", "word2").alias("phrase"), "a",
                   F.col("n1").alias("l"), F.col("n2").alias("r"), F.expr(score("n1", "n2")).alias("score")))
    three = (triples.withColumnRenamed("n", "a")
             .join(pairs.select("w1", "w2", F.col("n").alias("n12")), ["w1", "w2"])
             .join(pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("n").alias("n23")), ["w2", "w3"])
             .join(word(1), "w1").join(word(2), "w2").join(word(3), "w3")
             .withColumn("score1", F.expr(score("n1", "n23"))).withColumn("score2", F.expr(score("n12", "n3"))))
    early = F.col("score1") <= F.col("score2")
    three = three.select(F.col("lang1").alias("lang"), F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a",
                         F.when(early, F.col("n1")).otherwise(F.col("n12")).alias("l"), F.when(early, F.col("n23")).otherwise(F.col("n3")).alias("r"),
                         F.least("score1", "score2").alias("score"))
    found = materialize(two.unionByName(three), "phrases")
    best = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(256))  # the best of each part first, so that no task sorts a language
    for group in ([F.col("lang"), part], [F.col("lang")]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best))).where(F.col("rank") <= top)
    return found.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection's most telling phrases in each language."""
    return collocations(documents(spark, data_dir))
