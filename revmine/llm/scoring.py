"""Language-model scores from a weighted backoff automaton.

The automaton's states are the n-grams that occur in training, up to ``ORDER - 1`` words long.
A state has a weighted arc for every word seen after it and a failure arc to the state without
its first word; smoothed word counts are the start state. One pass from left to right adds up
log10 probabilities. The probabilities after every state sum to 1, with one class for unknown
words.

All n-grams count, however rare, so the automaton grows with the corpus and no machine holds it
whole. Texts are packed into chunks. Each chunk sends its distinct n-grams' hashes, sorted, to the
tasks that own their ranges and gets the corpus's counts back in the same order. From these it
compiles the states and arcs that its texts can reach, and its texts walk through them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from revmine.llm.language import held_out
from revmine.llm.tables import documents, id_and_text
from revmine.llm.text import _BASE, mix, slices, text_bytes, word_hashes
from revmine.session import materialize

ORDER = 3
DISCOUNT = 0.75
STRENGTH = 100.0  # failure arcs weigh as much as this many readings of a state
CHUNK_BYTES = 8 << 20
PART_TOKENS = 1 << 18
STRETCH = 256  # tokens
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
END = np.uint64(0x5BD1E995A3C59AC3)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's words, each followed by the end token, and the texts' offsets."""
    hashes, _, bounds = word_hashes(*text_bytes(column))
    return np.insert(hashes, bounds[1:], END), bounds + np.arange(len(bounds))


def ngrams(found: np.ndarray, bounds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length from 1 to ``ORDER``, the n-grams' hashes and the tokens at which they end.

    A text starts as if an end had come before it; no n-gram reaches further back.
    """
    place = np.arange(len(found))
    since = place - np.repeat(bounds[:-1], np.diff(bounds))
    grams, key = [(found, place)], found
    for size in range(2, ORDER + 1):
        with np.errstate(over="ignore"):
            key = mix(np.roll(key, 1) * _BASE + found)
        at = np.flatnonzero(since >= size - 2)
        grams.append((key[at], at))
    return grams


def _pack(values: np.ndarray) -> bytes:
    """Compress 64-bit values, byte by byte with the highest bytes together, as small ones differ least there."""
    raw = values.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    raw = pa.decompress(packed[8:], decompressed_size=8 * size, codec="zstd")
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, size).T).view(kind).ravel()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack texts of about ``CHUNK_BYTES`` into one row each, so that no reader splits a chunk."""
    number, held, size = TaskContext.get().partitionId() << 32, [], 0

    def flush():
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            for part in held:
                out.write_batch(part)
        return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["chunk", "data"])

    for part in slices(batches):
        held.append(part)
        size += part.nbytes
        if size >= CHUNK_BYTES:
            yield flush()
            number, held, size = number + 1, [], 0
    if held:
        yield flush()


def _texts(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all().combine_chunks()


def _chunk_ngrams(bits: int):
    """Each chunk's distinct n-grams with their training counts (0: only in held-out texts)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, data in zip(batch.column("chunk"), batch.column("data")):
                texts = _texts(data.as_py())
                found, bounds = tokens(texts.column("text"))
                learn = np.repeat(texts.column("learn").to_numpy().astype(np.int64), np.diff(bounds))
                for size, (keys, at) in enumerate(ngrams(found, bounds)):
                    key, which = np.unique(keys, return_inverse=True)
                    n = np.bincount(which, weights=learn[at], minlength=len(key)).astype(np.int64)
                    cuts = np.searchsorted(key >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
                    parts = np.flatnonzero(np.diff(cuts))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(parts), chunk.as_py())), pa.array((parts + (size << bits)).astype(np.int32)),
                         pa.array([_pack(np.diff(key[cuts[i]:cuts[i + 1]], prepend=np.uint64(0))) for i in parts], pa.binary()),
                         pa.array([_pack(n[cuts[i]:cuts[i + 1]]) for i in parts], pa.binary())], ["chunk", "part", "keys", "n"])
    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by part, the same rows with the counts of all chunks; the first row of a
    part also has the part's distinct n-grams in training and their sum."""
    part, held = None, []

    def flush():
        if held:
            keys = [np.cumsum(_unpack(k, np.uint64), dtype=np.uint64) for _, k, _ in held]
            key, which = np.unique(np.concatenate(keys), return_inverse=True)
            n = np.bincount(which, weights=np.concatenate([_unpack(c, np.int64) for _, _, c in held]), minlength=len(key)).astype(np.int64)
            ends = np.cumsum([len(k) for k in keys])
            first = np.arange(len(held)) == 0
            for i, (chunk, _, _) in enumerate(held):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk]), pa.array([part], pa.int32()), pa.array([_pack(n[which[ends[i] - len(keys[i]):ends[i]]])], pa.binary()),
                     pa.array([int(np.count_nonzero(n)) * int(first[i])]), pa.array([int(n.sum()) * int(first[i])])],
                    ["chunk", "part", "n", "distinct", "total"])

    for batch in batches:
        for row in zip(*(batch.column(c) for c in ("part", "chunk", "keys", "n"))):
            if row[0].as_py() != part:
                yield from flush()
                part, held = row[0].as_py(), []
            held.append([x.as_py() for x in row[1:]])
    yield from flush()


class Automaton(NamedTuple):
    """States are numbered, the start state being 0. Every word has an arc from the start state."""
    words: int
    arcs: np.ndarray  # state * words + word, ascending
    weights: np.ndarray
    targets: np.ndarray
    failures: np.ndarray
    failure_weights: np.ndarray
    after_end: int  # where texts begin

    def read(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Let many readers take one word each: log10 probabilities and new states."""
        weight, state, waiting = np.zeros(len(word)), state.copy(), np.arange(len(word))
        while len(waiting):
            wanted = state[waiting] * self.words + word[waiting]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            hit = self.arcs[arc] == wanted
            done, arc, waiting = waiting[hit], arc[hit], waiting[~hit]
            weight[done] += self.weights[arc]
            state[done] = self.targets[arc]
            weight[waiting] += self.failure_weights[state[waiting]]
            state[waiting] = self.failures[state[waiting]]
        return weight, state


def compile_automaton(found: np.ndarray, bounds: np.ndarray, seen: np.ndarray, total: int, distinct: int) -> tuple[Automaton, np.ndarray]:
    """The part of the corpus's automaton that some texts can reach, and the number of each token's word.

    ``seen`` has a row for each length: how often training has the n-gram that ends at each token.
    """
    arcs, failures, failure_weights, states = [], [np.zeros(1, np.int64)], [np.zeros(1)], 1
    for size, (keys, at) in enumerate(ngrams(found, bounds), 1):
        _, first, which = np.unique(keys, return_index=True, return_inverse=True)
        place = at[first]  # where each n-gram occurs once
        n = seen[size - 1, place]
        if size == 1:
            words, width, source, shorter = which, len(n), np.zeros(len(n), np.int64), np.zeros(len(n), np.int64)
            chance = np.where(n > 0, n - DISCOUNT, DISCOUNT * distinct) / total if total else np.ones(len(n))
        else:
            before, after = ending[place - 1], ending[place]  # before the first token stands the last one, an end
            source, shorter = reached[before], reached[after]
            chance = (n + STRENGTH * chance[after]) / (times[before] + STRENGTH)
        reached = shorter
        if size < ORDER:
            reached = np.where(n > 0, states + np.arange(len(n)), shorter)
            failures.append(shorter)
            failure_weights.append(np.log10(STRENGTH / (n + STRENGTH)))
            states += len(n)
        if size == 1:
            after_end = int(reached[words[-1]])
        kept = np.flatnonzero((n > 0) | (size == 1))
        arcs.append((source[kept] * width + words[place[kept]], np.log10(chance[kept]), reached[kept]))
        ending, times = np.zeros(len(words), np.int64), n
        ending[at] = which
    key, weight, target = (np.concatenate(x) for x in zip(*arcs))
    order = np.argsort(key)
    return Automaton(width, key[order], weight[order], target[order], np.concatenate(failures), np.concatenate(failure_weights), after_end), words


def walk(automaton: Automaton, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """log10 probability of every text, all being read side by side from left to right.

    Long texts are read in stretches. A state holds at most ``ORDER - 1`` words, so a reader that
    starts as many words early, without counting them, is in the right state when its stretch begins.
    """
    parts = -(-np.diff(bounds) // STRETCH)
    text = np.repeat(np.arange(len(parts)), parts)
    start = bounds[text] + STRETCH * (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts))
    begin = np.maximum(start - (ORDER - 1), bounds[text])
    length = np.minimum(start + STRETCH, bounds[text + 1]) - begin
    order = np.argsort(-length, kind="stable")
    text, start, begin, length = text[order], start[order], begin[order], length[order]
    state, score = np.where(begin == bounds[text], automaton.after_end, 0), np.zeros(len(text))
    for step in range(length[0]):
        reading = np.searchsorted(-length, -step)
        at = begin[:reading] + step
        weight, state[:reading] = automaton.read(state[:reading], words[at])
        score[:reading] += np.where(at >= start[:reading], weight, 0)
    return np.bincount(text, weights=score, minlength=len(parts))


def _walk_parts(found: np.ndarray, bounds: np.ndarray, seen: np.ndarray, total: int, distinct: int) -> np.ndarray:
    """Scores of all texts, with an automaton for every ``PART_TOKENS`` tokens or so, to save memory."""
    cuts = [0, *(np.flatnonzero(np.diff(bounds[:-1] // PART_TOKENS)) + 1).tolist(), len(bounds) - 1]
    scores = []
    for first, last in zip(cuts, cuts[1:]):
        lo, hi = bounds[first], bounds[last]
        own = bounds[first:last + 1] - lo
        scores.append(walk(*compile_automaton(found[lo:hi], own, seen[:, lo:hi], total, distinct), own))
    return np.concatenate(scores)


def _score(total: int, distinct: int, bits: int):
    """Score chunks: rows come as a chunk's n-gram counts by part, then its texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[] for _ in range(ORDER)]
        for batch in batches:
            for part, n, data in zip(*(batch.column(c) for c in ("part", "n", "data"))):
                if not data.is_valid:
                    held[part.as_py() >> bits].append(_unpack(n.as_py(), np.int64))
                    continue
                texts = _texts(data.as_py())
                found, bounds = tokens(texts.column("text"))
                seen = np.zeros((ORDER, len(found)), np.int64)
                for times, n, (keys, at) in zip(seen, held, ngrams(found, bounds)):
                    if len(at):
                        times[at] = np.concatenate(n)[np.unique(keys, return_inverse=True)[1]]
                held = [[] for _ in range(ORDER)]
                base = np.log10((seen[0] + 1) / (total + distinct + 1))
                sums = [*(np.add.reduceat(x, bounds[:-1]) for x in ((seen[0] > 0).astype(np.int64), base)),
                        _walk_parts(found, bounds, seen, total, distinct)]
                yield pa.RecordBatch.from_arrays(
                    [*(texts.column(x).combine_chunks() for x in ("doc_id", "learn")), pa.array(np.diff(bounds)), pa.array(sums[0]),
                     pa.array(np.full(len(texts), total)), pa.array(sums[1]), pa.array(sums[2])],
                    ["doc_id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return run


def score_texts(docs: DataFrame, learn: F.Column) -> DataFrame:
    """log10 probability of every whole text under a model of the texts for which ``learn`` holds.

    Returns ``doc_id``, ``learn``, ``n_tokens`` (words and one end), ``n_known`` (of those, seen in
    training), ``train_tokens``, ``base_score`` (add-one word counts) and ``score`` (the automaton).
    Null texts count as empty: they have an end only. Without training texts both scores use
    one class for all words.
    """
    spark = docs.sparkSession
    flagged = docs.withColumn("learn", F.coalesce(learn, F.lit(False)))
    chunks = materialize(id_and_text(flagged, "learn").mapInArrow(_chunks, "chunk long, data binary"), "chunks")
    number, tasks = chunks.agg(F.count("*"), F.max(F.shiftright("chunk", 32)) + 1).first()
    bits = max(4, number.bit_length())
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), number)
    freed = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")  # the n-grams' hashes are larger than the texts that are moved next
    try:
        counted = materialize(
            chunks.mapInArrow(_chunk_ngrams(bits), "chunk long, part int, keys binary, n binary")
            .repartitionById(parts, F.col("part") % parts).sortWithinPartitions("part")
            .mapInArrow(_add_up, "chunk long, part int, n binary, distinct long, total long"), "counts")
    finally:
        spark.conf.set(FREE_SHUFFLES, freed)
    total, distinct = counted.where(F.col("part") < 1 << bits).agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("total", "distinct"))).first()

    rows = counted.select("chunk", "part", "n", F.lit(None).cast("binary").alias("data")).union(
        chunks.select("chunk", F.lit(ORDER << bits), F.lit(None).cast("binary"), "data"))
    place = F.shiftright("chunk", 32) + F.col("chunk").bitwiseAND(0xFFFFFFFF) * F.lit(tasks or 1)
    return (rows.repartitionById(parts, (place % parts).cast("int")).sortWithinPartitions("chunk", "part").mapInArrow(
        _score(total, distinct, bits), "doc_id long, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents; a seventh of them is held out from training."""
    scored = score_texts(documents(spark, data_dir), ~held_out(7, 2))
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
