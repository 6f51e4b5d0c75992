"""Remove passages that other documents already hold.

A sentence ends with punctuation or a line break, and so does a part of a sentence. The shortest
runs of whole sentences with at least ``WORDS`` words are hashed, one from every sentence on and
one up to every sentence's end, so that they cover a repeated passage to both its ends. Runs
are joined globally by hash; of equal runs the first stays, by doc_id, row and position, and the
sentences that any other one covers go. Case A-Z and white space don't matter.

Every row has a key of its own, so rows that share a doc_id count as different documents.

Equal runs inside one task are settled there, so a passage in a third of all documents sends
one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from revmine.llm.tables import documents, id_and_text
from revmine.llm.text import _BASE, _BASE_INVERSE, mix, powers, slices, text_bytes, word_hashes
from revmine.session import freed_after, materialize

WORDS = 20
_ENDS = np.zeros(256, dtype=np.int64)
_ENDS[list(b".!?,;:\n")] = 1


def runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number, first word and end word of every run of sentences."""
    data, offsets = text_bytes(column)
    hashes, places, bounds = word_hashes(data, offsets)
    if not len(hashes):
        return hashes, *(np.zeros(0, np.int64),) * 3
    ends = np.concatenate(([0], np.cumsum(_ENDS[data])))
    closes = np.diff(ends[np.concatenate((places, [len(data)]))]) > 0
    closes[bounds[1:][np.diff(bounds) > 0] - 1] = True
    cuts = np.concatenate(([0], np.flatnonzero(closes) + 1))
    after = np.searchsorted(cuts, cuts + WORDS)
    before = np.searchsorted(cuts, cuts - WORDS, side="right") - 1
    place = np.arange(len(cuts))
    fits, reaches = after < len(cuts), before >= 0
    reaches[reaches] = after[before[reaches]] != place[reaches]
    first = np.concatenate((cuts[fits], cuts[before[reaches]]))
    end = np.concatenate((cuts[after[fits]], cuts[reaches]))
    owner = np.searchsorted(bounds, first, side="right") - 1
    whole = end <= bounds[owner + 1]
    first, owner, end = first[whole], owner[whole], end[whole]
    with np.errstate(over="ignore"):
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers(_BASE, len(hashes)), dtype=np.uint64)))
        key = mix((total[end] - total[first]) * powers(_BASE_INVERSE, len(hashes))[first] + (end - first).astype(np.uint64))
    return key, owner, first - bounds[owner], end - bounds[owner]


def _local_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All runs of a task; those that can't be the first of their kind are marked ``later``."""
    parts: list[tuple] = []
    for batch in slices(batches):
        key, owner, first, end = runs(batch.column("text"))
        parts.append((key.view(np.int64), *(batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)[owner] for c in ("doc_id", "row")),
                      first.astype(np.int32), end.astype(np.int32)))
    if not parts:
        return
    key, doc, row, first, end = map(np.concatenate, zip(*parts))
    order = np.lexsort((first, row, doc, key))
    key, doc, row, first, end = key[order], doc[order], row[order], first[order], end[order]
    later = np.concatenate(([False], key[1:] == key[:-1])) if len(key) else np.zeros(0, bool)
    key = np.where(later, mix((row * 1_000_003 + first).view(np.uint64)).view(np.int64), key)
    for lo in range(0, len(key), 100_000):
        yield pa.RecordBatch.from_arrays([pa.array(x[lo:lo + 100_000]) for x in (key, doc, row, first, end, later)],
                                         ["key", "doc_id", "row", "first", "end", "later"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by (later, key, doc_id, row, first), all but the first of each key."""
    last = None
    for batch in batches:
        if batch.num_rows:
            key, later = batch.column("key").to_numpy(), batch.column("later").to_numpy(zero_copy_only=False)
            same = np.concatenate(([last == key[0]], key[1:] == key[:-1]))
            last = None if later[-1] else key[-1]
            yield batch.filter(pa.array(later | same)).select(["row", "first", "end"])


def repeated_runs(texts: DataFrame) -> DataFrame:
    """``row``, ``first`` and ``end`` word of every run that an earlier one equals.

    ``texts`` has ``doc_id``, ``text`` and ``row``, a number that no other row has. Rows without a doc_id
    come after all others.
    """
    last = F.lit((1 << 63) - 1)
    rows = texts.withColumn("doc_id", F.coalesce("doc_id", last)).mapInArrow(
        _local_runs, "key long, doc_id long, row long, first int, end int, later boolean")
    return (rows.repartition("key").sortWithinPartitions("later", "key", "doc_id", "row", "first")
            .mapInArrow(_repeats, "row long, first int, end int"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        _, places, bounds = word_hashes(data, offsets)
        texts, removed, kept_words = [], [], []
        for i, cuts in enumerate(batch.column("cuts").to_pylist()):
            lo, hi, words = int(offsets[i]), int(offsets[i + 1]), int(bounds[i + 1] - bounds[i])
            gone = np.zeros(words + 1, dtype=np.int64)
            for cut in cuts or ():
                gone[cut["first"]] += 1
                gone[cut["end"]] -= 1
            gone = np.concatenate(([0], np.cumsum(gone)[:-1] > 0, [0])).astype(np.int8)
            starts, ends = np.flatnonzero(np.diff(gone) == 1), np.flatnonzero(np.diff(gone) == -1)
            at = np.append(places[bounds[i]:bounds[i + 1]], hi)
            spans = [(int(at[a]) - lo, int(at[b]) - lo) for a, b in zip(starts, ends)]
            edges = [0, *(x for span in spans for x in span), hi - lo]
            raw = data[lo:hi].tobytes()
            texts.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])).decode())
            removed.append([raw[a:b].decode() for a, b in spans])
            kept_words.append(int(words - (ends - starts).sum()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(removed, pa.list_(pa.string())), pa.array(kept_words, pa.int64())],
            ["doc_id", "text", "removed", "n_words"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document without the sentences that an earlier document, or an earlier part, holds.

    Returns ``doc_id``, the remaining ``text``, ``removed`` (the passages taken out, in order) and
    ``n_words`` left. Null texts count as empty.
    """
    texts = materialize(id_and_text(docs).withColumn("row", F.monotonically_increasing_id()), "texts")
    with freed_after(texts.sparkSession):  # runs take more room than the texts, which are moved next
        repeats = materialize(repeated_runs(texts), "repeats")
    cuts = repeats.groupBy(F.col("row").alias("cut_row")).agg(F.collect_list(F.struct("first", "end")).alias("cuts"))
    return (texts.join(cuts, texts["row"] == cuts["cut_row"], "left").select("doc_id", "text", "cuts")
            .mapInArrow(_cut, "doc_id long, text string, removed array<string>, n_words long"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without passages that repeat across or within them."""
    return remove_repeated_passages(documents(spark, data_dir))
