"""Aligned tokens against whole texts encoded at once."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from revmine.llm.alignment import BYTE_TOKENIZER, PIECE_TOKENIZER, aligned_texts, pair_counts, with_pair_counts
from revmine.llm.bpe import byte_symbols


@pytest.fixture(scope="module")
def plain():
    """A function from a text to its A tokens and B tokens, as (id, start, end) in bytes; None where bytes differ."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, BYTE_TOKENIZER))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_TOKENIZER))
    byte_of = {s: i for i, s in byte_symbols().items()}

    def placed(ids, pieces):
        out, at = [], 0
        for i, p in zip(ids, pieces):
            out.append((i, at, at + len(p)))
            at += len(p)
        return out

    def run(text):
        if not text:
            return None
        a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        a_parts = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in a_ids]
        b_parts = [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if {b"".join(a_parts), b"".join(b_parts)} != {(" " + text).encode()}:
            return None
        return placed(a_ids, a_parts), placed(b_ids, b_parts)
    return run


def expected(texts, plain):
    links, rows = {}, {}
    for i, text in texts.items():
        found = plain(text)
        if not found:
            rows[i] = (0, 0, 0, "")
            links[i] = Counter()
            continue
        a, b = found
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [",".join(str(t) for t, _, e in a if s < e <= f) + "|" + ",".join(str(t) for t, _, e in b if s < e <= f)
                  for s, f in zip([0, *ends], ends)]
        rows[i] = (len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest())
        links[i] = Counter((x, y) for x, s, e in a for y, t, f in b if s < f and t < e)
    total = sum(links.values(), Counter())
    top = defaultdict(int)
    for (_, y), n in total.items():
        top[y] = max(top[y], n)
    return {i: (*rows[i], sum(c.values()), sum(n for p, n in c.items() if total[p] == top[p[1]]), sum(n * total[p] for p, n in c.items()))
            for i, c in links.items()}


def odd_texts():
    """Made up for the test: odd white space, special tokens' names, characters that a tokenizer changes, long texts."""
    rng = random.Random(5)
    bits = ["the", "river", " ", "  ", "\n", "\t", "naïve", "漢字", "🙂", "12345", "don't", "<|endoftext|>", "</s>", " ", "　", " ", "x́",
            ",", "...", "\r\n", "\u0085", "\x1c", "​", "<0x41>", "e", "Straße", "᠎"]
    texts = [None, "", " ", "  ", "a", "a ", " a", "a \n ", "one ▁ two", "▁", "\x00", "x" * 3_000, "漢字かな" * 400]
    texts += [" ".join(rng.choice(bits) for _ in range(60)) for _ in range(60)]
    texts += ["".join(rng.choice(bits) for _ in range(300)) for _ in range(60)]
    return dict(enumerate(texts))


@pytest.mark.parametrize("part_bytes,known_pairs", [(1 << 16, 1 << 21), (37, 100), (500, 0)])
def test_alignment_equals_whole_texts(spark, plain, part_bytes, known_pairs):
    texts = odd_texts()
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], "doc_id long, text string, row int, pairs string")
    aligned = aligned_texts(table, part_bytes=part_bytes).cache()
    rows = with_pair_counts(aligned, pair_counts(aligned), known_pairs).collect()
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.groups_sha256, r.n_links, r.n_best, r.count_sum) for r in rows}
    assert len(rows) == len(texts)
    assert got == expected(texts, plain)


def test_repeated_and_null_ids_and_no_rows(spark):
    table = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "three " * 50)], "doc_id long, text string")
    aligned = aligned_texts(table, part_bytes=40).cache()
    rows = with_pair_counts(aligned, pair_counts(aligned)).collect()
    assert sorted((r.doc_id or 0, r.n_links > 0) for r in rows) == [(0, True), (1, True), (1, True)]
    none = aligned_texts(table.limit(0))
    assert with_pair_counts(none, pair_counts(none)).count() == 0
