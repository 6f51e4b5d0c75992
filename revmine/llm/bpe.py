"""Byte-pair encoding and decoding with a minimal acyclic transducer as lexicon.

The vocabulary's whole words, those its training text used most, are compiled into an
automaton that shares prefixes and suffixes. Counting the words behind each arc numbers
every accepted word, and the number leads to the word's ids. Tasks memory-map the compiled
file. All other words are merged exactly, many at a time. Tokenizer files are those of the
``tokenizers`` library with byte-level symbols and an end-of-word suffix.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import tempfile
import unicodedata
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from revmine.llm.tables import documents, id_and_text
from revmine.llm.text import slices

TOKENIZER_FILE = "word_bpe_49k.json"
NEVER = np.int32(2**31 - 1)
CACHED_WORDS = 400_000
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^" + _SPACE + r"\p{L}\p{N}]+")
_GAP = re.compile(f"[{_SPACE}]+")


@lru_cache(maxsize=1)
def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte: itself where it has a visible form,
    else the next free one from 256 on."""
    shown = {b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def compile_lexicon(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Minimal automaton of sorted distinct words.

    Returns its arcs' sorted keys (state and byte), their targets, how many accepted words come
    before those behind each arc, and which states accept. State 0 is the start.
    """
    known: dict[tuple, int] = {}
    arcs: list[tuple] = []
    accepts: list[bool] = []
    behind: list[int] = []

    def close(node: list) -> int:
        shape = (node[0], tuple(node[1]))
        if shape not in known:
            known[shape] = len(arcs)
            arcs.append(shape[1])
            accepts.append(node[0])
            behind.append(node[0] + sum(behind[t] for _, t in shape[1]))
        return known[shape]

    path: list[list] = [[False, []]]
    last = b""
    for word in words:
        shared = len(os.path.commonprefix([last, word]))
        while len(path) > shared + 1:
            state = close(path.pop())
            path[-1][1].append((last[len(path) - 1], state))
        path += [[False, []] for _ in word[shared:]]
        path[-1][0], last = True, word
    while len(path) > 1:
        state = close(path.pop())
        path[-1][1].append((last[len(path) - 1], state))
    start = close(path[0])
    name = lambda s: (s - start) % len(arcs)
    rows = []
    for state, out in enumerate(arcs):
        skipped = int(accepts[state])
        for byte, target in out:
            rows.append((name(state) << 8 | byte, name(target), skipped))
            skipped += behind[target]
    keys, targets, skips = np.array(sorted(rows), dtype=np.int64).reshape(-1, 3).T
    return keys, targets, skips, np.roll(np.array(accepts, dtype=np.int64), -start)


class Codec:
    """Encoder over flat integer tables, which may be memory-mapped."""

    NAMES = ("symbols", "pairs", "ranks", "merged", "arc_keys", "arc_targets", "arc_skips", "accepts",
             "id_bounds", "ids", "specials")

    def __init__(self, tables: dict[str, np.ndarray], vocabulary: list[str]):
        self.__dict__.update(tables)
        self.vocabulary = vocabulary
        names = [vocabulary[i] for i in self.specials.tolist()]
        self.special_ids = dict(zip(names, self.specials.tolist()))
        self.special_split = re.compile("(" + "|".join(map(re.escape, sorted(names, key=len, reverse=True))) + ")") if names else None
        self.words: dict[str, bytes] = {}
        self.coded = self.ids.astype("<u4").tobytes()

    @classmethod
    def compile(cls, path: str) -> Codec:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = [""] * (max([*vocab.values(), *specials.values()]) + 1)
        for text, i in [*vocab.items(), *specials.items()]:
            names[i] = text
        suffix, shown = model["end_of_word_suffix"], byte_symbols()
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs, kind="stable")
        tables = {
            "symbols": np.array([[vocab[shown[b]] for b in range(256)], [vocab[shown[b] + suffix] for b in range(256)]]).ravel(),
            "pairs": pairs[order], "ranks": order, "merged": np.array([vocab[a + b] for a, b in merges]),
            "specials": np.array(sorted(specials.values())),
            **{k: np.zeros(0, np.int64) for k in ("arc_keys", "arc_targets", "arc_skips", "accepts", "id_bounds", "ids")}}
        codec = cls({k: v.astype(np.int64) for k, v in tables.items()}, names)
        byte_of = {c: b for b, c in shown.items()}
        words = sorted({bytes(byte_of[c] for c in t.removesuffix(suffix)) for t in vocab if t.endswith(suffix) and t != suffix})
        codes = codec.merge(words)
        codec.arc_keys, codec.arc_targets, codec.arc_skips, codec.accepts = compile_lexicon(words)
        codec.id_bounds = np.concatenate(([0], np.cumsum([len(c) // 4 for c in codes])))
        codec.coded = b"".join(codes)
        codec.ids = np.frombuffer(codec.coded, dtype="<u4").astype(np.int64)
        return codec

    def save(self, path: str) -> None:
        parts = [getattr(self, name) for name in self.NAMES]
        np.save(path, np.concatenate([np.array([len(p) for p in parts]), *parts]).astype(np.int64))

    @classmethod
    def load(cls, path: str, vocabulary: list[str]) -> Codec:
        flat = np.load(path, mmap_mode="r")
        bounds = len(cls.NAMES) + np.concatenate(([0], np.cumsum(flat[:len(cls.NAMES)])))
        return cls({n: flat[lo:hi] for n, lo, hi in zip(cls.NAMES, bounds[:-1], bounds[1:])}, vocabulary)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], NEVER).astype(np.int32)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Exact merges of each word: always the pair of lowest rank, leftmost first."""
        out = [b""] * len(words)
        sizes = np.array([len(w) for w in words])
        for low, high in ((0, 8), (8, 16), (16, 40)):
            group = np.flatnonzero((sizes > low) & (sizes <= high))
            for part in np.array_split(group, len(group) // 50_000 + 1):
                for i, code in zip(part.tolist(), self._merge_block([words[i] for i in part], high) if len(part) else ()):
                    out[i] = code
        for i in np.flatnonzero(sizes > 40).tolist():
            out[i] = self._merge_long(words[i])
        return out

    def _merge_block(self, words: list[bytes], width: int) -> list[bytes]:
        sizes = np.array([len(w) for w in words])
        row = np.repeat(np.arange(len(words)), sizes)
        column = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
        symbol = np.full((len(words), width + 2), -1, dtype=np.int32)
        symbol[row, column] = self.symbols[np.frombuffer(b"".join(words), dtype=np.uint8)
                                           + 256 * (column == sizes[row])]
        rank = np.full(symbol.shape, NEVER)
        rank[row, column] = self._rank(symbol[row, column], symbol[row, column + 1])
        after = np.tile(np.arange(1, width + 3, dtype=np.int16), (len(words), 1))
        before = np.tile(np.arange(-1, width + 1, dtype=np.int16), (len(words), 1))
        live = np.arange(len(words))
        while len(live):
            at = rank[live].argmin(axis=1)
            best = rank[live, at]
            live, at, best = (x[best < NEVER] for x in (live, at, best))
            gone = after[live, at]
            following, previous = after[live, gone], before[live, at]
            symbol[live, at] = self.merged[best]
            symbol[live, gone] = -1
            rank[live, gone] = NEVER
            after[live, at] = following
            before[live, following] = at
            rank[live, at] = self._rank(symbol[live, at], symbol[live, following])
            rank[live, previous] = self._rank(symbol[live, previous], symbol[live, at])
        left = symbol >= 0
        flat, bounds = symbol[left].astype("<u4").tobytes(), np.concatenate(([0], np.cumsum(left.sum(axis=1)))) * 4
        return [flat[lo:hi] for lo, hi in zip(bounds.tolist(), bounds[1:].tolist())]

    def _merge_long(self, word: bytes) -> bytes:
        n = len(word)
        symbol = self.symbols[np.frombuffer(word, dtype=np.uint8)].tolist()
        symbol[-1] = int(self.symbols[256 + word[-1]])
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        first = self._rank(np.array(symbol[:-1]), np.array(symbol[1:])).tolist()
        heap = [(r, i, symbol[i], symbol[i + 1]) for i, r in enumerate(first) if r < NEVER]
        heapq.heapify(heap)
        while heap:
            r, i, left, right = heapq.heappop(heap)
            j = after[i]
            if symbol[i] != left or j >= n or symbol[j] != right:
                continue
            symbol[i], symbol[j], after[i] = int(self.merged[r]), -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n:
                    r = int(self._rank(np.array([symbol[a]]), np.array([symbol[b]]))[0])
                    if r < NEVER:
                        heapq.heappush(heap, (r, a, symbol[a], symbol[b]))
        return np.array([s for s in symbol if s >= 0], dtype="<u4").tobytes()

    def look_up(self, words: list[bytes]) -> np.ndarray:
        """Number of each word in the lexicon, or -1."""
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        data = np.frombuffer(b"".join(words), dtype=np.uint8).astype(np.int64)
        start, number = np.cumsum(sizes) - sizes, np.full(len(words), -1, dtype=np.int64)
        live, state, skipped, place = np.arange(len(words)), np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), 0
        while len(live):
            done = sizes[live] == place
            ended = done & (self.accepts[state] == 1)
            number[live[ended]] = skipped[ended]
            live, state, skipped = live[~done], state[~done], skipped[~done]
            key = state << 8 | data[start[live] + place]
            arc = np.minimum(np.searchsorted(self.arc_keys, key), len(self.arc_keys) - 1)
            there = self.arc_keys[arc] == key
            live, state, skipped = live[there], self.arc_targets[arc[there]], skipped[there] + self.arc_skips[arc[there]]
            place += 1
        return number

    def learn(self, words: set[str]) -> None:
        """Add the ids of new lower-cased words, as white space separates them, to the cache."""
        mixed = {w: _PIECE.findall(w) for w in words if not w.isalpha()}
        new = [w for w in words if w not in mixed]
        new += {p for pieces in mixed.values() for p in pieces} - self.words.keys() - words
        new += [w for w, pieces in mixed.items() if pieces == [w]]
        raw = [w.encode() for w in new]
        number = self.look_up(raw)
        known = np.flatnonzero(number >= 0)
        at = number[known]
        for i, lo, hi in zip(known.tolist(), self.id_bounds[at].tolist(), self.id_bounds[at + 1].tolist()):
            self.words[new[i]] = self.coded[4 * lo:4 * hi]
        unseen = np.flatnonzero(number < 0).tolist()
        self.words.update(zip([new[i] for i in unseen], self.merge([raw[i] for i in unseen])))
        find = self.words.__getitem__
        for word, pieces in mixed.items():
            if word not in self.words:
                self.words[word] = b"".join(map(find, pieces))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        out, waiting = [b""] * len(texts), []
        for i, text in enumerate(texts):
            if self.special_split and any(name in text for name in self.special_ids):
                parts = self.special_split.split(text)
                codes = self.encode(parts[::2])
                marks = [np.array([self.special_ids[m]], dtype="<u4").tobytes() for m in parts[1::2]] + [b""]
                out[i] = b"".join(x for pair in zip(codes, marks) for x in pair)
            else:
                text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
                odd = any(c in text for c in "\x1c\x1d\x1e\x1f")
                waiting.append((i, list(filter(None, _GAP.split(text))) if odd else text.split()))
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        new = set().union(*(w for _, w in waiting)) - self.words.keys()
        if new:
            self.learn(new)
        find = self.words.__getitem__
        for i, words in waiting:
            out[i] = b"".join(map(find, words))
        return out

    def decode(self, ids: bytes) -> str:
        """The tokens' texts, separated by spaces: this tokenizer has no decoder that joins them."""
        return " ".join(map(self.vocabulary.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def share_codec(spark: SparkSession, tokenizer: str | None = None):
    """Compile a tokenizer file and send it to the executors; returns a function that opens it there."""
    codec = Codec.compile(tokenizer or default_tokenizer())
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = os.path.join(tempfile.mkdtemp(prefix="revmine-"), name)
    codec.save(path)
    spark.sparkContext.addFile(path)
    vocabulary = spark.sparkContext.broadcast(codec.vocabulary)
    return lambda: Codec.load(SparkFiles.get(name), vocabulary.value)


def encode_texts(docs: DataFrame, tokenizer: str | None = None, codec=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns in ``keep`` and ``ids`` (array of int) of every whole text.

    Null texts count as empty and give no ids. Special tokens in a text get their own id.
    """
    opened = codec or share_codec(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local = opened()
        for batch in slices(batches):
            codes = local.encode(batch.column("text").to_pylist())
            bounds = np.concatenate(([0], np.cumsum([len(c) // 4 for c in codes]))).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(codes), dtype="<i4")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(batch.column(c) for c in keep), ids],
                                             ["doc_id", *keep, "ids"])

    texts = id_and_text(docs, *keep)
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in texts.schema if f.name in keep)
    return texts.mapInArrow(run, f"doc_id long, {kept}ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str | None = None, codec=None, digest: bool = False) -> DataFrame:
    """``doc_id`` and the decoded ``text`` of every row's ``ids``.

    With ``digest``, instead of the text: the number of ids and the SHA-256 of ids and text.
    """
    opened = codec or share_codec(encoded.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local = opened()
        for batch in batches:
            column = batch.column("ids")
            flat, bounds = column.values.to_numpy(), column.offsets.to_numpy().tolist()
            for first in range(0, batch.num_rows, 500):
                codes = [flat[lo:hi].tobytes() for lo, hi in zip(bounds[first:first + 500], bounds[first + 1:first + 501])]
                texts, ids = map(local.decode, codes), batch.column("doc_id").slice(first, 500)
                if not digest:
                    yield pa.RecordBatch.from_arrays([ids, pa.array(list(texts), pa.string())], ["doc_id", "text"])
                    continue
                sha = lambda x: hashlib.sha256(x).hexdigest()
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([len(c) // 4 for c in codes], pa.int64()), pa.array(list(map(sha, codes)), pa.string()),
                     pa.array([sha(t.encode()) for t in texts], pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    shape = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digest else "text string"
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id long, {shape}")


def encoded_document_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; returns counts and digests of ids and decoded text."""
    codec = share_codec(spark)
    return decode_ids(encode_texts(documents(spark, data_dir), codec=codec), codec=codec, digest=True)
