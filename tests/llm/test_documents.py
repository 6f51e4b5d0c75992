"""Document operators on small rows made up for the tests, against plain Python versions."""

import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from revmine import session
from revmine.llm import bpe, exact, fingerprints, jaccard, language, mixing, passages, private, quality, scoring, text

SCHEMA = "doc_id long, text string, lang string, source string, key string, n int"
WORDS = "the of and river stone light under green quiet seven paper wheel garden north copper".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "."]) + str(rng.randint(0, 9)) * rng.randint(0, 1) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null, empty and very long texts, copies, near copies, nulls and clashing column names."""
    base = prose(1, 200)
    texts = [None, "", " \n", "One", "12 34", base, base.upper(), base + " more words at the end", base.replace("river", "lake", 1),
             prose(2, 30_000), prose(3, 60), prose(4, 3), prose(4, 3), "Ünïcode çafé ünd wörter " * 4, "x" * 5_000, "漢字 かな"]
    rows = [(i, t, "aa" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", "k", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", text.encode().lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_hashing_many_texts_takes_little_memory():
    column = pa.array(["a few short words " * 100] * 5_000)
    tracemalloc.start()
    try:
        found = sum(len(text.word_hashes(*text.text_bytes(part.column("text")))[0])
                    for part in text.slices([pa.record_batch([column], ["text"])], most_bytes=text.BLOCK_BYTES))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 2_000_000 and peak < 16e6


def test_near_duplicates_match_all_pairs(docs, empty):
    sets = {i: shingles(t) for i, t in texts_of(docs).items()}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_texts(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}
    assert jaccard.similar_texts(empty).count() == 0


@pytest.mark.parametrize("key_bits", [64, 2])
def test_exact_groups_also_when_keys_collide(docs, empty, key_bits):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t)
    texts = {i: lower(t) for i, t in texts_of(docs).items()}
    got = {r.doc_id: r for r in exact.exact_groups(docs, key_bits, bucket_entries=2).collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        same = [j for j, other in texts.items() if other == text]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
        assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact.exact_groups(empty).count() == 0


def test_one_copy_stays_when_ids_repeat_or_lack(spark):
    rows = [(1, "Same"), (1, "same"), (None, "same"), (None, "No id"), (None, "no ID"), (None, "no id"), (2, None), (2, ""), (3, "Alone"), (None, "alone too")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = exact.exact_groups(table).collect()
    of = lambda text: [r for r in got if r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()]
    for text, keep, size in (("same", 1, 3), ("no id", None, 3), ("", 2, 2), ("alone", 3, 1), ("alone too", None, 1)):
        group = of(text)
        assert {(r.keep_id, r.group_size) for r in group} == {(keep, size)} and len(group) == size
        assert [r.doc_id for r in group if r.kept] == [keep]


def test_a_frequent_text_moves_once_per_task(spark):
    table = spark.range(0, 4_000, 1, 4).selectExpr("id as doc_id", "if(id % 3 = 0, 'hot', cast(id div 6 as string)) as text")
    _, index = exact.build_index(table, key_bits=6, bucket_entries=4)
    found = index.collect()
    assert len({r.bucket for r in found}) > 4 and max(r.chain for r in found) > 4
    assert [(r.keep_id, r.group_size) for r in found if r.text_sha256 == hashlib.sha256(b"hot").hexdigest()] == [(3999, 1334)]


def test_copies_are_dropped_by_row(spark):
    base = prose(8, 100)
    rows = [(1, "Twice"), (1, "twice"), (None, "No id"), (None, "No id"), (5, "Alone"), (5, "Copied"), (6, "Copied"),
            (7, base), (8, base + " more"), (8, "Other text")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    once = corpus_pipeline.keep_one_copy(spark, table, "")
    key = lambda r: (r[0] or 0, r[1].lower())
    expected = sorted([(1, "twice"), (None, "no id"), (5, "alone"), (6, "copied"), (7, base.lower()), (8, base.lower() + " more"), (8, "other text")], key=key)
    assert sorted(((r.doc_id, r.text.lower()) for r in once.collect()), key=key) == expected
    left = corpus_pipeline.keep_one_near_copy(spark, once, "").collect()
    assert sorted(((r.doc_id, r.text.lower()) for r in left), key=key) == [x for x in expected if x != (8, base.lower() + " more")]


def test_deduplication_keeps_no_second_copy_of_texts(spark, monkeypatch):
    paths, write = [], session.scratch_path
    monkeypatch.setattr(session, "scratch_path", lambda *args: paths.append(write(*args)) or paths[-1])
    base = prose(8, 100)
    table = spark.createDataFrame([(1, base, "en"), (2, base + " more", "en"), (3, prose(9, 100), "en")], "doc_id long, text string, lang string")
    docs = session.materialize(corpus_pipeline.keep_known_languages(spark, table, ""), "known")
    left = corpus_pipeline.keep_one_near_copy(spark, docs, "").collect()
    assert sorted(r.doc_id for r in left) == [1, 3]
    assert not any("/numbered-" in p for p in paths)
    sets = [p.removeprefix("file:") for p in paths if "/sets-" in p]
    assert sets and not any(os.path.exists(p) for p in sets)


def test_directory_splits_full_buckets():
    buckets = exact.directory(np.array([9, 1, 1, 1, 0, 0, 1, 1]), 4)
    assert len(buckets) == 8 and len(set(buckets[:4])) == 3 and len(set(buckets[4:])) == 1


def test_languages_are_told_apart(spark, docs, empty):
    french = "les maisons sont grandes et la rivière coule doucement vers la mer"
    english = "the houses are large and the river flows gently towards the sea"
    train = spark.createDataFrame([(french, "fr"), (english, "en")] * 20, "text string, lang string")
    filters = language.train_filters(train)
    asked = spark.createDataFrame([(1, "la rivière et la mer"), (2, "The river AND the sea"), (3, None), (4, "12 !")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language.identify(asked, filters).collect()}
    assert got == {1: "fr", 2: "en", 3: "und", 4: "und"}
    assert {r.doc_id for r in language.keep_identified(asked, filters).collect()} == {1, 2}
    assert all(0 <= r.score <= 1 for r in language.identify(docs, filters).collect())
    assert language.identify(empty, language.train_filters(empty)).count() == 0


def test_more_than_64_languages_are_told_apart(spark):
    rng = random.Random(5)
    words = {f"l{i:02}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(20)] for i in range(70)}
    train = spark.createDataFrame([(" ".join(w), name) for name, w in words.items()], "text string, lang string")
    asked = spark.createDataFrame([(i, " ".join(w[::-1])) for i, w in enumerate(words.values())], "doc_id long, text string")
    filters = language.train_filters(train)
    assert [r.lang_pred for r in language.identify(asked, filters).orderBy("doc_id").collect()] == list(words)
    assert language.keep_identified(asked, filters).count() == 70


def test_scores_add_up_and_base_is_exact(spark, docs, empty):
    learn = "doc_id % 3 <> 0"
    from pyspark.sql import functions as F
    got = {r.doc_id: r for r in scoring.score_texts(docs, F.expr(learn)).collect()}
    split = {i: t.encode().lower().split() + [None] for i, t in texts_of(docs).items()}
    counts = Counter(w for i, words in split.items() if i % 3 for w in words)
    total = sum(counts.values())
    for i, words in split.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9) and got[i].score < 0
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
    assert scoring.score_texts(empty, F.lit(True)).count() == 0


def test_scores_use_every_ngram_and_probabilities_sum_to_one(spark, docs):
    from pyspark.sql import functions as F
    split = {i: [None, *t.encode().lower().split(), None] for i, t in texts_of(docs).items()}
    seen = Counter(tuple(words[max(0, at - size + 1):at + 1]) for i, words in split.items() if i % 3
                   for at in range(1, len(words)) for size in range(1, min(scoring.ORDER, at + 1) + 1))
    single = {g[0]: n for g, n in seen.items() if len(g) == 1}
    total = sum(single.values())

    def chance(before, word):
        n = single.get(word, 0)
        p = (n - scoring.DISCOUNT if n else scoring.DISCOUNT * len(single)) / total
        for size in range(1, len(before) + 1):
            state = tuple(before[-size:])
            p = (seen[(*state, word)] + scoring.STRENGTH * p) / (seen[state] + scoring.STRENGTH)
        return p

    reach = scoring.ORDER - 1
    got = {r.doc_id: r.score for r in scoring.score_texts(docs, F.expr("doc_id % 3 <> 0")).collect()}
    for i, words in split.items():
        assert math.isclose(got[i], sum(math.log10(chance(words[max(0, at - reach):at], words[at])) for at in range(1, len(words))), rel_tol=1e-9)
    for state in ([None], [None, b"one"], [b"the", b"river"], [b"unseen"]):
        assert math.isclose(sum(chance(state, w) for w in [*single, "unknown"]), 1)


def test_fingerprints_follow_the_edit(docs, empty):
    texts = sorted(texts_of(docs).items(), reverse=True)
    got = {r.doc_id: r for r in fingerprints.compare_fingerprints(docs).collect()}
    assert len(got) == len(texts)
    for (i, text), (_, following) in zip(texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        new = text[:len(text) - half] + following[:half]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(new.encode()).hexdigest()
        assert got[i].fingerprint == fingerprints.as_string(fingerprints.fingerprint(text))
        assert 0 <= got[i].near_next <= 1 and (text != following or got[i].near_next == 1)
    assert fingerprints.compare_fingerprints(empty).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_edits_do_not_depend_on_the_order_of_rows(spark):
    rows = [(7, "one two three"), (7, "four five six"), (7, "seven eight"), (None, "nine ten"), (None, "eleven twelve"), (3, None), (3, "last one")]
    order = sorted(rows, key=lambda r: (r[0] or -1, r[1] or ""), reverse=True)
    expected = [hashlib.sha256((a[:len(a) - len(a) // 2] + b[:len(a) // 2]).encode()).hexdigest()
                for a, b in zip([t or "" for _, t in order], [t or "" for _, t in order[1:] + order[:1]])]
    for given in (rows, rows[::-1]):
        got = fingerprints.compare_fingerprints(spark.createDataFrame(given, "doc_id long, text string")).collect()
        assert sorted(r.edited_sha256 for r in got) == sorted(expected)


def test_encoding_equals_the_library(docs, empty):
    from tokenizers import Tokenizer
    known = Tokenizer.from_file(bpe.default_tokenizer())
    codec = bpe.share_codec(docs.sparkSession)
    encoded = bpe.encode_texts(docs, codec=codec)
    expected = {i: known.encode(t, add_special_tokens=False).ids for i, t in texts_of(docs).items()}
    assert {r.doc_id: r.ids for r in encoded.collect()} == expected
    decoded = {r.doc_id: r.text for r in bpe.decode_ids(encoded, codec=codec).collect()}
    assert decoded == {i: known.decode(ids, skip_special_tokens=False) for i, ids in expected.items()}
    local = bpe.Codec.compile(bpe.default_tokenizer())
    odd = ["it's I'LL ΣΑΣ <|endoftext|>x", "\x1c a\x1cb", "ab" * 60, "½ ~~''s's"]
    assert [np.frombuffer(c, "<u4").tolist() for c in local.encode(odd)] == [e.ids for e in known.encode_batch(odd, add_special_tokens=False)]
    assert bpe.encode_texts(empty, codec=codec).count() == 0


def test_repeated_passage_stays_once(spark, empty):
    passage = "Copper wheels turn. " + prose(9, 50) + ". Quiet gardens sleep."
    rows = [(1, f"First own words here. {passage} The end."), (2, f"Other start, in short. {passage} Another end."), (3, "Clean and short."), (4, None)]
    got = {r.doc_id: r for r in passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == rows[0][1] and got[3].text == rows[2][1] and got[4].text == ""
    assert len(got[2].removed) == 1 and len(got[2].text.split()) < 20 and got[2].text.startswith("Other start")
    assert passages.remove_repeated_passages(empty).count() == 0


def test_repeated_passage_goes_to_its_last_word(spark):
    clauses = [" ".join(f"{name}{i}" for i in range(n)) for name, n in (("a", 21), ("b", 15), ("c", 6), ("d", 5))]
    passage = ", ".join(clauses) + "."
    table = spark.createDataFrame([(1, f"Mine. {passage} One end."), (2, f"Yours. {passage} Other end.")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in passages.remove_repeated_passages(table).collect()}
    assert got == {1: f"Mine. {passage} One end.", 2: "Yours. Other end."}


def test_rows_with_one_doc_id_keep_a_passage_once(spark):
    passage = " ".join(f"word{i}" for i in range(30)) + "."
    table = spark.createDataFrame([(1, passage), (1, passage), (1, f"Own start. {passage}")], "doc_id long, text string")
    got = sorted(r.text for r in passages.remove_repeated_passages(table).collect())
    assert sum(passage in text for text in got) == 1 and len(got) == 3


def test_rows_without_doc_id_lose_repeats_too(spark):
    passage = " ".join(f"word{i}" for i in range(30)) + "."
    table = spark.createDataFrame([(None, passage), (None, passage), (7, f"Own start. {passage}")], "doc_id long, text string")
    got = [(r.doc_id, passage in r.text) for r in passages.remove_repeated_passages(table).collect()]
    assert sorted(got, key=str) == [(7, True), (None, False), (None, False)]


def test_quality_votes_separate_tables_from_prose(spark, empty):
    rows = [(i, prose(i, 40) if i % 2 else " | ".join(prose(i, 40).split()), i % 2) for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    voters = quality.train_voters(table, table.where("doc_id < 60").select("doc_id", "label"))
    got = {r.doc_id: r.score for r in quality.score_quality(table.where("doc_id >= 60"), voters).collect()}
    assert all((score > 0.5) == bool(i % 2) for i, score in got.items())
    none = quality.train_voters(empty, table.select("doc_id", "label"))
    assert [r.score for r in quality.score_quality(table.limit(1), none).collect()] == [0.5]


def test_mixing_follows_weights_and_repeats_itself(spark, docs, empty):
    many = spark.range(6000).selectExpr("id as doc_id", "if(id % 3 = 0, null, concat('s', id % 3)) as source", "'x' as copy")
    mixed = mixing.mix_sources(many, {"s1": 3.0, None: 1.0}, rows=8000)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"s1", None} and abs(counts["s1"] - 6000) < 400 and abs(counts[None] - 2000) < 250
    again = mixing.mix_sources(many.repartition(7), {"s1": 3.0, None: 1.0}, rows=8000)
    assert mixed.exceptAll(again).isEmpty() and again.exceptAll(mixed).isEmpty()
    assert mixing.mix_sources(docs).columns == [*docs.columns, "copy"] and mixing.mix_sources(empty).count() == 0


def test_rows_without_doc_id_are_drawn_one_by_one(spark):
    table = spark.range(2000).selectExpr("cast(null as long) as doc_id", "'same' as text", "if(id < 1000, 'a', 'b') as source")
    mixed = mixing.mix_sources(table)
    times = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(850 < n < 1150 for n in times.values())
    assert mixed.rdd.glom().map(len).filter(lambda n: n > 0).count() > 1 or mixed.rdd.getNumPartitions() == 1


def test_private_patterns_and_other_spellings(spark, empty):
    # Numbers and addresses made up for the test.
    text = "mail a.b@mail.example.com or 10.0.0.255, card 4111 1111 1111 1111, phone +1 (017) 555-7713."
    found = [(private.KINDS[k], text[a:b]) for a, k, b in private.pattern_spans(text)]
    assert found == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713")]
    examples = [(f"word then +1 ({i}) 555-{i}7 and more", None) for i in range(100, 160)]
    examples = [(t, private.pattern_spans(t)) for t, _ in examples] + [(f"in {i} of the {i} parts", []) for i in range(50)]
    tagger = private.train_tagger(examples + [private.rewritten(t, s) for t, s in examples])
    rows = spark.createDataFrame([(1, "word then (321) 555-3217 and more"), (2, None), (3, "in 7 parts")], "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in private.find_private(rows, tagger).collect()}
    assert got == {1: [("phone", 10, 24)], 2: [], 3: []}
    assert private.find_private(empty, private.train_tagger([])).count() == 0


def test_scores_do_not_depend_on_parts_and_stretches(monkeypatch):
    texts = pa.array([" ".join(random.Random(i).choices("abcdefgh", k=(0, 1, 2, 50, 255, 256, 257, 900)[i % 8])) for i in range(80)])
    found, bounds = scoring.tokens(texts)
    seen = np.zeros((scoring.ORDER, len(found)), np.int64)
    for times, (keys, at) in zip(seen, scoring.ngrams(found, bounds)):
        _, which, n = np.unique(keys, return_inverse=True, return_counts=True)
        times[at] = np.where(n > 2, n, 0)[which]
    whole = scoring._walk_parts(found, bounds, seen, len(found), 9)
    monkeypatch.setattr(scoring, "PART_TOKENS", 500)
    monkeypatch.setattr(scoring, "STRETCH", 7)
    assert np.allclose(whole, scoring._walk_parts(found, bounds, seen, len(found), 9))
