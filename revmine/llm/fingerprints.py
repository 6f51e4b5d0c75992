"""Document fingerprints from closed syncmers.

A stretch of K characters is an anchor if, of the shorter stretches inside it, the one with
the smallest hash is the first or the last. That depends on nothing outside the stretch, so
an edit moves or removes only the anchors that it touches. A fingerprint keeps the anchors
with the smallest hashes and where they are; two fingerprints are alike as far as they share
anchors at positions that one common shift explains.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from revmine.llm.tables import documents, id_and_text
from revmine.llm.text import mix, run_hashes

K, INNER = 16, 10
ANCHORS = 64
SLACK = 0.1  # how far shifts may differ, as a share of the longer text


def anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the text's closed syncmers; a text without any is one anchor itself."""
    points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    inner = run_hashes(mix(points + np.uint64(1)), INNER)
    inside = K - INNER + 1
    n = len(inner) - inside + 1
    if n > 0:
        least = inner[:n].copy()
        for i in range(1, inside):
            np.minimum(least, inner[i:i + n], out=least)
        at = np.flatnonzero((least == inner[:n]) | (least == inner[inside - 1:]))
        if len(at):
            with np.errstate(over="ignore"):
                return mix(inner[at] * np.uint64(31) + inner[at + inside - 1]), at
    if not len(points):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return run_hashes(mix(points + np.uint64(2)), len(points)) if len(points) < 4 * K else mix(points[:1]), np.zeros(1, np.int64)


def fingerprint(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The ANCHORS smallest distinct anchor hashes, each with its first position."""
    hashes, places = anchors(text)
    if len(hashes) > 8 * ANCHORS:
        low = hashes <= np.partition(hashes, 4 * ANCHORS)[4 * ANCHORS]
        if len(np.unique(hashes[low])) >= ANCHORS:
            hashes, places = hashes[low], places[low]
    hashes, first = np.unique(hashes, return_index=True)
    return hashes[:ANCHORS], places[first[:ANCHORS]]


def as_string(mark: tuple[np.ndarray, np.ndarray]) -> str:
    """``hash@position`` of each anchor, in hexadecimal, joined by dots."""
    return ".".join(f"{h:x}@{p:x}" for h, p in zip(mark[0].tolist(), mark[1].tolist()))


def likeness(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> float:
    """Estimated share of common anchors, 0 to 1; two empty texts are alike."""
    if not len(one[0]) or not len(other[0]):
        return float(len(one[0]) == len(other[0]))
    common, i, j = np.intersect1d(one[0], other[0], assume_unique=True, return_indices=True)
    union = np.union1d(one[0], other[0])
    most = len(union) if max(len(one[0]), len(other[0])) < ANCHORS else ANCHORS
    counted = common <= union[:most][-1]
    shift = one[1][i][counted] - other[1][j][counted]
    if not len(shift):
        return 0.0
    reach = max(one[1].max(), other[1].max()) * SLACK + 1
    return float(np.count_nonzero(np.abs(shift - np.median(shift)) <= reach) / len(union[:most]))


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the following text's start."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def with_following(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Rows grouped so that each text directly precedes the next one in descending doc_id.

    Ranges of ids become partitions. Each is sorted and also gets the first row of the range
    after it, marked ``ahead``; the last range gets the table's first row. Null ids come last, and
    rows with one id follow each other in descending order of their texts.
    """
    texts = id_and_text(docs).withColumn("place", F.coalesce("doc_id", F.lit(-(1 << 63))))
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted({int(q) for q in texts.stat.approxQuantile("place", [i / parts for i in range(1, parts)], 0.2 / parts)}) if parts > 1 else []
    part = F.size(F.filter(F.lit(cuts), lambda cut: cut > F.col("place"))) if cuts else F.lit(0)
    texts = texts.withColumn("part", part)
    firsts = sorted((r["part"], r["first"]) for r in texts.groupBy("part").agg(F.max("place").alias("first")).collect())
    if firsts:
        ahead = F.create_map(*[F.lit(x) for (p, _), (_, first) in zip(firsts, firsts[1:] + firsts[:1]) for x in (first, p)])
        own = F.struct(F.col("part"), F.lit(False).alias("ahead"))
        more = F.struct(ahead[F.col("place")].alias("part"), F.lit(True).alias("ahead"))
        texts = texts.withColumn("to", F.explode(F.when(ahead[F.col("place")].isNotNull(), F.array(own, more)).otherwise(F.array(own))))
    else:
        texts = texts.withColumn("to", F.struct("part", F.lit(False).alias("ahead")))
    return (texts.select("to.part", "to.ahead", "place", "doc_id", "text").repartitionById(parts, "part")
            .sortWithinPartitions("part", "ahead", F.desc("place"), F.desc("text")))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    last, done = None, None
    for batch in batches:
        rows = []
        for part, ahead, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("part", "ahead", "doc_id", "text"))):
            if ahead and part == done:
                continue
            mark = fingerprint(text)
            if last is not None:
                new = edited(last[1], text)
                new_mark = fingerprint(new)
                rows.append((last[0], len(last[1]), hashlib.sha256(new.encode()).hexdigest(), as_string(last[2]),
                             as_string(new_mark), likeness(last[2], new_mark), likeness(last[2], mark)))
            last, done = (None, part) if ahead else ((doc_id, text, mark), done)
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=_SCHEMA)


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                     ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def compare_fingerprints(docs: DataFrame) -> DataFrame:
    """Each text's fingerprint, that of the text after an edit, and how alike they are.

    The edit replaces the last half by the start of the next document, in descending doc_id.
    Null texts count as empty; a single document is followed by itself.
    """
    return with_following(docs).mapInArrow(
        _compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, before and after an edit."""
    return compare_fingerprints(documents(spark, data_dir))
