"""Personal data: e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find what is written in the usual way. A linear-chain conditional random field
over the shapes of neighbouring tokens, trained from a small labelled table, adds what is
written otherwise, such as phone numbers without a country code. Only stretches around digits
and at signs are decoded, many at a time, by Viterbi's algorithm in numpy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from revmine.llm.tables import documents, id_and_text
from revmine.llm.text import slices, text_bytes

KINDS = ("email", "ip", "card", "phone")
LABELS = 1 + 2 * len(KINDS)  # outside; start and rest of each kind
TRAINING_DOCUMENTS = 1_000
TRAINING_STRETCHES = 20
TRAINING_CHARS = 400
TRAINING_TOKENS = 60
REACH = 24
STEPS = 120

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\S")
_MARK = np.zeros(256, dtype=bool)
_MARK[48:58] = _MARK[64] = True


def luhn(digits: str) -> bool:
    """Whether the digits pass the card-number checksum."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the fixed patterns find, leftmost and without overlap per kind."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, 0, free := domain.end()))
        at = text.find("@", max(at + 1, free))
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def windows(text: str) -> Iterator[tuple[int, int]]:
    """Stretches around digits and at signs, widened to white space where that is near."""
    start = end = None
    for m in re.finditer(r"[0-9@]+", text):
        lo, hi = max(m.start() - REACH, 0), min(m.end() + REACH, len(text))
        if end is not None and lo <= end:
            end = hi
            continue
        if end is not None:
            yield start, end
        start, end = lo, hi
    if end is not None:
        yield start, end


def _features(text: str, lo: int, hi: int) -> tuple[list[tuple[int, int]], list[list[str]]]:
    """Tokens of a stretch and the features of each: its shape, its neighbours' and its spacing."""
    places, shapes = [], []
    for m in _TOKEN.finditer(text, lo, hi):
        token = m[0]
        if token[0] in "0123456789":
            size = len(token)
            shape = f"9{size if size < 5 else '5-13' if size < 14 else '14-19' if size < 20 else '20'}"
            shape += "luhn" if 14 <= size <= 19 and luhn(token) else "byte" if size < 4 and int(token) < 256 else ""
        else:
            shape = "a" if token[0].isalpha() else token
        places.append(m.span())
        shapes.append(shape)
    around = ["<", "<", *shapes, ">", ">"]
    close = [a[1] == b[0] for a, b in zip(places, places[1:])]
    close = [False, *close, False]
    return places, [[f"0{around[i + 2]}", f"-{around[i + 1]}", f"+{around[i + 3]}", f"={around[i]}", f"*{around[i + 4]}",
                     f"l{close[i]}{around[i + 1]}|{around[i + 2]}", f"r{close[i + 1]}{around[i + 2]}|{around[i + 3]}",
                     f"t{around[i + 1]}|{around[i + 2]}|{around[i + 3]}"] for i in range(len(shapes))]


@dataclass
class Tagger:
    """Feature numbers, their weights by label, and weights between neighbouring labels."""

    names: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def _emissions(self, sequences: list[list[list[str]]]) -> np.ndarray:
        longest, none = max(map(len, sequences)), len(self.weights) - 1
        codes = np.full((len(sequences), longest, 8), none)
        for i, sequence in enumerate(sequences):
            codes[i, :len(sequence)] = [[self.names.get(f, none) for f in token] for token in sequence]
        return self.weights[codes].sum(axis=2)

    def decode(self, sequences: list[list[list[str]]]) -> list[list[int]]:
        """Most likely labels of each sequence."""
        out: list[list[int]] = [[] for _ in sequences]
        order = sorted((i for i, s in enumerate(sequences) if s), key=lambda i: len(sequences[i]))
        while order:
            size = max(1, min(512, 100_000 // len(sequences[order[-1]])))
            part, order = order[-size:], order[:-size]
            scores = self._emissions([sequences[i] for i in part])
            sizes = np.array([len(sequences[i]) for i in part])
            best, back = scores[:, 0], np.zeros(scores.shape, dtype=np.int8)
            for t in range(1, scores.shape[1]):
                paths = best[:, :, None] + self.moves
                back[:, t] = paths.argmax(axis=1)
                best = np.where((t < sizes)[:, None], paths.max(axis=1) + scores[:, t], best)
            label, labels = best.argmax(axis=1), np.zeros(scores.shape[:2], dtype=np.int8)
            for t in range(scores.shape[1] - 1, -1, -1):
                labels[:, t] = label
                label = np.where((t < sizes) & (t > 0), back[np.arange(len(part)), t, label], label)
            for i, row, n in zip(part, labels.tolist(), sizes.tolist()):
                out[i] = row[:n]
        return out


def train_tagger(examples: list[tuple[str, list[tuple[int, int, int]]]], most_tokens: int = TRAINING_TOKENS) -> Tagger:
    """Fit the random field to texts with their (start, kind, end) spans by gradient ascent.

    Of each stretch the first ``most_tokens`` tokens are learnt from; decoding has no such bound.
    """
    sequences, truths = [], []
    for text, spans in examples:
        for lo, hi in windows(text):
            places, features = _features(text, lo, hi)
            labels = [0] * len(places)
            for start, kind, end in spans:
                inside = [i for i, (a, b) in enumerate(places) if a >= start and b <= end]
                for i in inside:
                    labels[i] = 2 * kind + (1 if i == inside[0] else 2)
            if places:
                sequences.append(features[:most_tokens])
                truths.append(labels[:most_tokens])
    names = {f: i for i, f in enumerate(sorted({f for s in sequences for t in s for f in t}))}
    tagger = Tagger(names, np.zeros((len(names) + 1, LABELS)), np.zeros((LABELS, LABELS)))
    if not sequences:
        tagger.weights[-1, 0] = 1.0
        return tagger
    n, longest = len(sequences), max(map(len, sequences))
    codes, truth, mask = np.full((n, longest, 8), len(names)), np.zeros((n, longest), int), np.zeros((n, longest), bool)
    for i, (sequence, labels) in enumerate(zip(sequences, truths)):
        codes[i, :len(labels)] = [[names[f] for f in t] for t in sequence]
        truth[i, :len(labels)], mask[i, :len(labels)] = labels, True
    goal = np.eye(LABELS)[truth] * mask[..., None]
    kinds, kind_of = np.unique(codes.reshape(-1, 8), axis=0, return_inverse=True)  # tokens with equal features
    kind_of = kind_of.ravel()
    pairs_of = lambda left, right: left.reshape(-1, LABELS).T @ right.reshape(-1, LABELS)  # sums over all neighbours
    want_moves = pairs_of(goal[:, :-1], goal[:, 1:])
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (tagger.weights, tagger.moves)]
    for step in range(1, STEPS + 1):
        scores = tagger.weights[kinds].sum(axis=1)[kind_of].reshape(n, longest, LABELS)
        moves = np.exp(tagger.moves)
        local = np.exp(scores - scores.max(axis=2, keepdims=True))
        ahead, behind = np.zeros_like(scores), np.ones_like(scores)
        ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, longest):
            value = ahead[:, t - 1] @ moves * local[:, t]
            ahead[:, t] = value / value.sum(axis=1, keepdims=True)
        for t in range(longest - 2, -1, -1):
            value = (behind[:, t + 1] * local[:, t + 1]) @ moves.T
            behind[:, t] = np.where(mask[:, t + 1, None], value / value.sum(axis=1, keepdims=True), 1.0)
        chance = ahead * behind
        chance /= chance.sum(axis=2, keepdims=True)
        left, right = ahead[:, :-1], local[:, 1:] * behind[:, 1:]
        share = mask[:, 1:, None] / ((left @ moves) * right).sum(axis=2, keepdims=True)
        joint = moves * pairs_of(left * share, right)
        error = (goal - chance) * mask[..., None]
        by_kind = [np.bincount(kind_of, error[..., k].ravel(), len(kinds)) for k in range(LABELS)]
        slope = np.stack([np.bincount(kinds.ravel(), np.repeat(e, 8), len(names) + 1) for e in by_kind], axis=1)
        for value, gradient, (mean, square) in zip((tagger.weights, tagger.moves), (slope, want_moves - joint), state):
            gradient = gradient / n - 1e-4 * value
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            value += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    tagger.weights[-1] = 0
    return tagger


def rewritten(text: str, spans: list[tuple[int, int, int]]) -> tuple[str, list[tuple[int, int, int]]]:
    """The text with its phone numbers written without a country code, and the moved spans."""
    parts, moved, last, shift = [], [], 0, 0
    for start, kind, end in spans:
        if kind == 3 and start >= last and (code := re.match(r"\+[0-9]{1,3}[ .-]+", text[start:end])):
            parts += [text[last:start], text[start + code.end():end]]
            moved.append((start - shift, kind, end - shift - code.end()))
            last, shift = end, shift + code.end()
        else:
            moved.append((start - shift, kind, end - shift))
    return "".join([*parts, text[last:]]), moved


def labelled_examples(docs: DataFrame, most: int = TRAINING_DOCUMENTS, most_stretches: int = TRAINING_STRETCHES,
                      most_chars: int = TRAINING_CHARS) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """A small labelled table: up to ``most`` stretches of as many documents, marked by the fixed patterns.

    A document gives ``most_stretches`` at most, so that long tables of numbers don't fill the sample, and
    each is cut to ``most_chars`` characters. These bounds hold for training only.

    Each stretch with a phone number comes a second time, without the country code.
    """
    marked = id_and_text(docs).where(F.col("text").rlike("[0-9][0-9]|@"))
    ids = [r[0] for r in marked.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").select("doc_id").limit(most).collect()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [t[max(lo - 10, 0):hi + 10] for t in batch.column("text").to_pylist() for lo, hi in list(windows(t))[:most_stretches]]
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.string())], ["part"])

    cut = marked.where(F.col("doc_id").isin(ids)).mapInArrow(run, "part string").distinct()
    parts = [r[0] for r in cut.orderBy(F.xxhash64("part"), "part").limit(most).collect()]
    examples = [(p[:most_chars], pattern_spans(p[:most_chars])) for p in parts]
    return examples + [rewritten(t, s) for t, s in examples if any(kind == 3 for _, kind, _ in s)]


def _added(tagger: Tagger, texts: list[str], base: list[list[tuple[int, int, int]]]) -> list[list[tuple[int, int, int]]]:
    """Spans that only the random field finds, none of which touches a pattern's span."""
    owners, stretches, sequences = [], [], []
    for i, text in enumerate(texts):
        for lo, hi in windows(text):
            places, features = _features(text, lo, hi)
            owners.append(i)
            stretches.append(places)
            sequences.append(features)
    added: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for i, places, labels in zip(owners, stretches, tagger.decode(sequences)):
        t = 0
        while t < len(labels):
            if not labels[t]:
                t += 1
                continue
            kind, first = (labels[t] - 1) // 2, t
            t += 1
            while t < len(labels) and labels[t] == 2 * kind + 2:
                t += 1
            start, end = places[first][0], places[t - 1][1]
            if _plausible(texts[i][start:end], kind) and not any(a < end and start < b for a, _, b in base[i]):
                added[i].append((start, kind, end))
    return added


def _plausible(text: str, kind: int) -> bool:
    """Whether a found span has what every value of its kind has."""
    digits = len(_digits(text))
    return ("@" in text and len(text) > 4, 4 <= digits <= 12 and text.count(".") == 3, 14 <= digits <= 19, 7 <= digits <= 15)[kind]


def find_private(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Personal data of every whole text.

    Returns ``doc_id``, ``base`` and ``spans``: arrays of (kind, start, end), in code points and by
    start, of what the patterns find and of all that is found. Null texts count as empty.
    """
    model = docs.sparkSession.sparkContext.broadcast(tagger)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            marks = np.concatenate(([0], np.cumsum(_MARK[data])))
            some = np.flatnonzero(np.diff(marks[offsets]))
            texts = batch.column("text").take(pa.array(some)).to_pylist()
            base = [pattern_spans(t) for t in texts]
            both = [[[], []] for _ in range(batch.num_rows)]
            for i, found, more in zip(some.tolist(), base, _added(model.value, texts, base)):
                both[i] = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(s)] for s in (found, found + more)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array([b[j] for b in both], kind) for j in (0, 1))],
                                             ["doc_id", "base", "spans"])

    spans = "array<struct<kind:string,start:long,end:long>>"
    return id_and_text(docs).mapInArrow(run, f"doc_id long, base {spans}, spans {spans}")


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = documents(spark, data_dir)
    found = find_private(docs, train_tagger(labelled_examples(docs)))
    joined = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
