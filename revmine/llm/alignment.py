"""Align the tokens of two tokenizers over every text: a byte-level one (A) and a piece one (B).

Both read a space and the text. Byte offsets where tokens of both end cut the tokens into groups, and
an A and a B token that overlap are linked. How often an id pair is linked over all texts tells how
well the ids correspond.

Neither tokenizer joins what stands before a space with that space, unless white space stands there
too. Such places are *cuts*: the text between two cuts has the same tokens wherever it occurs, so
every task encodes it once and keeps the result.

Long texts are dealt out in parts of some bytes. A part knows its cuts but not how its ends go on, so it
becomes a fragment: an open prefix up to its first cut, the counts of all that is closed, and an open
suffix from its last cut on. Joining two neighbours closes what lies between them. As the order of
joining doesn't matter, fragments are joined eight at a time by a tree of Spark tasks.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from revmine.llm.bpe import byte_symbols
from revmine.llm.tables import documents, id_and_text
from revmine.llm.text import BLOCK_BYTES, slices
from revmine.session import materialize

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
PART_BYTES = 1 << 16
JOINED = 8
KEPT_UNITS = 400_000
KNOWN_PAIRS = 1 << 21
_CUT = re.compile(r"(?<=\S)(?= )")
_NONE = np.zeros(0, dtype=np.int64)


@dataclass
class Closed:
    """What is known of text between two cuts. ``good`` tells whether both tokenizers give back its bytes."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    good: bool = True
    groups: str = ""
    pairs: np.ndarray = field(default_factory=lambda: _NONE)
    counts: np.ndarray = field(default_factory=lambda: _NONE)

    def __add__(self, other: Closed) -> Closed:
        pairs, place = np.unique(np.concatenate((self.pairs, other.pairs)), return_inverse=True)
        counts = np.zeros(len(pairs), dtype=np.int64)
        np.add.at(counts, place, np.concatenate((self.counts, other.counts)))
        return Closed(self.n_a + other.n_a, self.n_b + other.n_b, self.n_groups + other.n_groups, self.good and other.good,
                      ";".join(filter(None, (self.groups, other.groups))), pairs, counts)


class Aligner:
    """Both tokenizers, and the aligned tokens of the units of text between cuts seen so far."""

    def __init__(self, byte_tokenizer: bytes, piece_tokenizer: bytes):
        self.a = Tokenizer.from_str(byte_tokenizer.decode())
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_tokenizer)
        byte_of = {symbol: byte for byte, symbol in byte_symbols().items()}
        names = self.a.get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            self.a_bytes[i] = bytes(byte_of[c] for c in name) if all(c in byte_of for c in name) else name.encode()
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in x]) for x in (self.a_bytes, self.b_bytes))
        # how an id is shown: of A within and at the end of its group, then the same of B
        self.shown = [f"{i}{mark}" for ids, marks in ((self.a_bytes, ",|"), (self.b_bytes, ",;")) for mark in marks for i in range(len(ids))]
        self.shown_sizes = np.array(list(map(len, self.shown)))
        self.forget()

    def forget(self) -> None:
        self.units: dict[str, int] = {}
        self.groups: list[str] = []
        self.numbers = np.zeros((0, 4), dtype=np.int64)  # tokens of A, of B, groups, whether good
        self.pairs, self.bounds = _NONE, np.zeros(1, dtype=np.int64)

    def _align(self, units: list[str]) -> list[tuple[list[str], np.ndarray, np.ndarray, np.ndarray]]:
        """Groups, numbers, pairs and links of each unit. All but a lone unit end without white space."""
        text = "".join(units)
        raw = text.encode()
        a = np.array(self.a.encode(text, add_special_tokens=False).ids, dtype=np.int64)
        b = np.array(self.b.encode(text[1:], num_threads=1) if text != " " else [self.b.piece_to_id("▁")], dtype=np.int64)
        if any(b"".join(map(x.__getitem__, ids.tolist())) != raw for x, ids in ((self.a_bytes, a), (self.b_bytes, b))):
            if len(units) == 1:
                return [([""], np.zeros((1, 4), np.int64), _NONE, np.zeros(1, np.int64))]
            half = len(units) // 2
            return self._align(units[:half]) + self._align(units[half:])
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        unit_ends = np.cumsum([len(u.encode()) for u in units])
        ended = np.zeros(len(raw) + 1, dtype=np.int8)
        ended[a_ends] = 1
        ended[b_ends] += 2
        link_ends, group_ends = np.flatnonzero(ended), np.flatnonzero(ended == 3)
        pairs = a[np.searchsorted(a_ends, link_ends)] << 32 | b[np.searchsorted(b_ends, link_ends)]
        # A tokens of a group come before its B tokens, and those before the next group's
        shown = np.zeros(len(a) + len(b), dtype=np.int64)
        a_last, b_last = (np.searchsorted(ends, group_ends) for ends in (a_ends, b_ends))
        a_group, b_group = (np.searchsorted(group_ends, ends) for ends in (a_ends, b_ends))
        shown[np.arange(len(a)) + np.concatenate(([0], b_last + 1))[a_group]] = a + len(self.a_bytes) * (ended[a_ends] == 3)
        shown[np.arange(len(b)) + (a_last + 1)[b_group]] = 2 * len(self.a_bytes) + b + len(self.b_bytes) * (ended[b_ends] == 3)
        line = "".join(map(self.shown.__getitem__, shown.tolist()))
        up_to = [np.concatenate(([0], np.searchsorted(ends, unit_ends, side="right"))) for ends in (a_ends, b_ends, group_ends, link_ends)]
        cuts = np.concatenate(([0], np.cumsum(self.shown_sizes[shown])))[up_to[0] + up_to[1]].tolist()
        numbers = np.stack([*(np.diff(x) for x in up_to[:3]), np.ones(len(units), np.int64)], axis=1)
        return [([line[i:j - 1] for i, j in zip(cuts, cuts[1:])], numbers, pairs, np.diff(up_to[3]))]

    def learn(self, units: Iterable[str]) -> None:
        new = [u for u in units if u not in self.units]
        lone = [u for u in new if u[-1].isspace()]
        new = [u for u in new if not u[-1].isspace()]
        found = [x for part in ([new] if new else []) + [[u] for u in lone] for x in self._align(part)]
        if found:
            groups, numbers, pairs, links = zip(*found)
            self.units.update(zip(new + lone, range(len(self.units), len(self.units) + len(new) + len(lone))))
            self.groups += [g for part in groups for g in part]
            self.numbers = np.concatenate((self.numbers, *numbers))
            self.pairs = np.concatenate((self.pairs, *pairs))
            self.bounds = np.concatenate((self.bounds, self.bounds[-1] + np.cumsum(np.concatenate(links))))

    def close(self, texts: list[str]) -> list[Closed]:
        """Tokens, groups and links of texts that begin with a space at a cut and end at one."""
        split = [_CUT.split(t) if t else [] for t in texts]
        if len(self.units) > KEPT_UNITS:
            self.forget()
        self.learn(set().union(*split))
        out = []
        for units in split:
            at = np.fromiter(map(self.units.__getitem__, units), dtype=np.int64, count=len(units))
            n_a, n_b, n_groups, good = self.numbers[at].sum(axis=0).tolist()
            first, sizes = self.bounds[at], self.bounds[at + 1] - self.bounds[at]
            place = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            pairs, counts = np.unique(self.pairs[place], return_counts=True)
            out.append(Closed(n_a, n_b, n_groups, good == len(units), ";".join(map(self.groups.__getitem__, at.tolist())), pairs, counts))
        return out


@dataclass
class Fragment:
    """A part of a text. Without a cut inside it, ``suffix`` is None and ``prefix`` holds all of it."""

    prefix: str
    closed: Closed
    suffix: str | None

    @classmethod
    def of(cls, part: str, starts: bool, aligner: Aligner) -> Fragment:
        """``starts``: the part begins at a cut, as that which begins a text does."""
        units = _CUT.split(part)
        prefix = "" if starts else units.pop(0)
        if not units:
            return cls(prefix, Closed(), None)
        return cls(prefix, aligner.close(["".join(units[:-1])])[0], units[-1])

    def join(self, after: Fragment, aligner: Aligner) -> Fragment:
        if self.suffix is None:
            return Fragment(self.prefix + after.prefix, after.closed, after.suffix)
        between = self.suffix + after.prefix
        if after.suffix is None:
            return Fragment(self.prefix, self.closed, between)
        return Fragment(self.prefix, self.closed + aligner.close([between])[0] + after.closed, after.suffix)

    def end(self, aligner: Aligner) -> Closed:
        """All of a text, from a fragment that covers it."""
        return self.closed + aligner.close([self.suffix or ""])[0]


@lru_cache(maxsize=1)
def _aligner(byte_tokenizer: bytes, piece_tokenizer: bytes) -> Aligner:
    return Aligner(byte_tokenizer, piece_tokenizer)


_CLOSED = "n_a long, n_b long, n_groups long, good boolean, groups string, pairs array<long>, counts array<long>"
_FRAGMENT = f"row long, doc_id long, part long, prefix string, suffix string, {_CLOSED}"
_TEXT = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, counts array<long>"


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    bounds = np.concatenate(([0], np.cumsum([len(x) for x in arrays]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([_NONE, *arrays])))


def _whole_texts(ids: pa.Array, found: list[Closed]) -> pa.RecordBatch:
    """Rows of whole texts. Those whose bytes a tokenizer doesn't give back have no tokens."""
    found = [c if c.good else Closed() for c in found]
    digests = [hashlib.sha256(c.groups.encode()).hexdigest() if c.groups else "" for c in found]
    return pa.RecordBatch.from_arrays(
        [ids, *(pa.array([getattr(c, n) for c in found], pa.int64()) for n in ("n_a", "n_b", "n_groups")),
         pa.array(digests, pa.string()), _lists([c.pairs for c in found]), _lists([c.counts for c in found])],
        ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "counts"])


def _fragment_rows(keys: list[tuple], found: list[Fragment]) -> pa.RecordBatch:
    columns = [pa.array(list(c), pa.int64()) for c in zip(*keys)]
    closed = [f.closed for f in found]
    plain = [pa.array([getattr(c, n) for c in closed], kind) for n, kind in
             (("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("good", pa.bool_()), ("groups", pa.string()))]
    return pa.RecordBatch.from_arrays(
        [*columns, pa.array([f.prefix for f in found], pa.string()), pa.array([f.suffix for f in found], pa.string()), *plain,
         _lists([c.pairs for c in closed]), _lists([c.counts for c in closed])],
        ["row", "doc_id", "part", "prefix", "suffix", "n_a", "n_b", "n_groups", "good", "groups", "pairs", "counts"])


def _fragments_of(table: pa.Table | pa.RecordBatch) -> list[Fragment]:
    rows = table.select(["prefix", "suffix", "n_a", "n_b", "n_groups", "good", "groups"]).to_pylist()
    lists = zip(*([np.asarray(x.values.to_numpy(zero_copy_only=False), dtype=np.int64) for x in table.column(c)] for c in ("pairs", "counts")))
    return [Fragment(r.pop("prefix"), Closed(**{k: v for k, v in r.items() if k != "suffix"}, pairs=p, counts=n), r["suffix"])
            for r, (p, n) in zip(rows, lists)]


def _cut_parts(part_bytes: int):
    """Texts as parts of about ``part_bytes``, cut wherever a character begins."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most_bytes=BLOCK_BYTES):
            for row, doc, text in zip(*(batch.column(c).to_pylist() for c in ("row", "doc_id", "text"))):
                raw, cuts = text.encode(), [0]
                while cuts[-1] < len(raw):
                    end = cuts[-1] + part_bytes
                    while end < len(raw) and raw[end] & 0xC0 == 0x80:
                        end += 1
                    cuts.append(min(end, len(raw)))
                parts = [raw[lo:hi].decode() for lo, hi in zip(cuts, cuts[1:])]
                n = len(parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row] * n, pa.int64()), pa.array([doc] * n, pa.int64()), pa.array(range(n), pa.int64()), pa.array(parts, pa.string())],
                    ["row", "doc_id", "part", "text"])
    return run


def aligned_texts(docs: DataFrame, tokenizers: tuple[str, str] | None = None, part_bytes: int = PART_BYTES) -> DataFrame:
    """Per row: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256``, its linked id ``pairs`` and their ``counts``.

    A pair is the A id times 2**32 plus the B id. Texts of more than ``part_bytes`` are shared out
    among tasks. Null and empty texts, and those that a tokenizer changes, have no tokens.
    """
    spark = docs.sparkSession
    folder = os.environ.get("TOKENIZER_DIR", "")
    paths = tokenizers or (os.path.join(folder, BYTE_TOKENIZER), os.path.join(folder, PIECE_TOKENIZER))
    models = spark.sparkContext.broadcast([open(p, "rb").read() for p in paths])  # as large as two vocabularies
    texts = id_and_text(docs).withColumn("row", F.monotonically_increasing_id())

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*models.value)
        for batch in slices(batches, most_bytes=BLOCK_BYTES):
            yield _whole_texts(batch.column("doc_id"), aligner.close([" " + t if t else "" for t in batch.column("text").to_pylist()]))

    def open_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*models.value)
        for batch in slices(batches, most_bytes=BLOCK_BYTES):
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("row", "doc_id", "part"))))
            yield _fragment_rows(keys, [Fragment.of(t if part else " " + t, not part, aligner)
                                        for (_, _, part), t in zip(keys, batch.column("text").to_pylist())])

    def join(group: pa.Table) -> pa.Table:
        aligner = _aligner(*models.value)
        group = group.sort_by("part")
        joined = reduce(lambda x, y: x.join(y, aligner), _fragments_of(group))
        key = (group.column("row")[0].as_py(), group.column("doc_id")[0].as_py(), group.column("part")[0].as_py() // JOINED)
        return pa.Table.from_batches([_fragment_rows([key], [joined])])

    def end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*models.value)
        for batch in batches:
            yield _whole_texts(batch.column("doc_id"), [f.end(aligner) for f in _fragments_of(batch)])

    size = F.octet_length("text")
    short = texts.where(size <= part_bytes).mapInArrow(align, _TEXT)
    longest = docs.agg(F.max(F.octet_length("text"))).first()[0] or 0
    parts = -(-longest // part_bytes)
    if parts < 2:
        return short
    fragments = (texts.where(size > part_bytes).mapInArrow(_cut_parts(part_bytes), "row long, doc_id long, part long, text string")
                 .repartition("row", "part").mapInArrow(open_ends, _FRAGMENT))
    while parts > 1:
        fragments = fragments.groupBy("row", F.floor(F.col("part") / JOINED)).applyInArrow(join, _FRAGMENT)
        parts = -(-parts // JOINED)
    return short.unionByName(fragments.mapInArrow(end, _TEXT))


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs, place = np.unique(batch.column("pairs").flatten().to_numpy(), return_inverse=True)
        counts = np.bincount(place, weights=batch.column("counts").flatten().to_numpy(), minlength=len(pairs))
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts.astype(np.int64))], ["pair", "n"])


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, ``n`` (its links over all texts) and ``best`` (no other A id is linked more often with its B id)."""
    counts = materialize(aligned.mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pairs")
    piece = F.col("pair").bitwiseAND(0xFFFFFFFF)
    top = counts.groupBy(piece.alias("piece")).agg(F.max("n").alias("top"))
    return materialize(counts.join(top, piece == F.col("piece")).select("pair", "n", (F.col("n") == F.col("top")).alias("best")), "pairs")


def with_pair_counts(aligned: DataFrame, counts: DataFrame, known_pairs: int = KNOWN_PAIRS) -> DataFrame:
    """Per row of ``aligned``, besides its numbers: ``n_links``, ``n_best`` and ``count_sum``.

    The most frequent pairs, ``known_pairs`` at most, are sent to every task. The counts of all others
    are joined to the rows that have them.
    """
    spark = aligned.sparkSession
    sizes = {r["size"]: r["count"] for r in counts.groupBy(F.floor(F.log2("n")).alias("size")).count().collect()}
    least, total = 64, 0
    while least and total + sizes.get(least - 1, 0) <= known_pairs:
        least -= 1
        total += sizes.get(least, 0)
    frequent = F.col("n") >= F.lit(2.0 ** least)
    table = counts.where(frequent).select("pair", "n", "best").toArrow().sort_by("pair")
    known = spark.sparkContext.broadcast([table.column(c).to_numpy() for c in ("pair", "n", "best")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, often, best = known.value
        for batch in batches:
            pairs, counts = (batch.column(c).flatten().to_numpy() for c in ("pairs", "counts"))
            bounds = np.concatenate(([0], np.cumsum(batch.column("pairs").value_lengths().to_numpy())))
            at = np.minimum(np.searchsorted(keys, pairs), max(len(keys) - 1, 0))
            found = keys[at] == pairs if len(keys) else np.zeros(len(pairs), dtype=bool)
            sums = [counts, *(np.where(found, counts * x[at], 0) if len(keys) else np.zeros(len(pairs), np.int64) for x in (best, often))]
            sums = [np.diff(np.concatenate(([0], np.cumsum(x)))[bounds]) for x in sums]
            lost = np.concatenate(([0], np.cumsum(~found)))[bounds].astype(np.int32)
            rest = [pa.ListArray.from_arrays(pa.array(lost), pa.array(x[~found])) for x in (pairs, counts)]
            names = ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *map(pa.array, sums), *rest],
                                             [*names, "n_links", "n_best", "count_sum", "pairs", "counts"])

    kept = "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, n_best long, count_sum long"
    rows = aligned.withColumn("row", F.monotonically_increasing_id()).mapInArrow(run, f"{kept}, pairs array<long>, counts array<long>")
    if not least:
        return rows.drop("row", "pairs", "counts")
    rows = materialize(rows, "linked")
    rest = rows.where("size(pairs) > 0").select("row", F.explode(F.arrays_zip("pairs", "counts")).alias("x")).select(
        "row", F.col("x.pairs").alias("pair"), F.col("x.counts").alias("links"))
    more = (rest.join(counts.where(~frequent), "pair").groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("more_best"), F.sum(F.col("links") * F.col("n")).alias("more_sum")))
    return rows.join(more, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"))


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of both tokenizers align in every document of the collection."""
    aligned = materialize(aligned_texts(documents(spark, data_dir)), "aligned")
    found = with_pair_counts(aligned, pair_counts(aligned))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
