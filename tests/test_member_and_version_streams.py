"""Streams that keep state per key: versions out of order, either side first, restarts between batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from revmine.sources.schemas import REVIEWS, USERS
from revmine.streaming.members import member_stream, read_new_member_reviews, start_new_member_reviews
from revmine.streaming.reviews import review_stream
from revmine.streaming.versions import changed_versions, read_review_versions, reviews_as_of, start_review_versions

START = dt.datetime(2021, 3, 1)


def day(n: float) -> dt.datetime:
    return START + dt.timedelta(days=n)


def write_rows(spark, rows, columns, schema, path):
    table = spark.createDataFrame(rows, columns)
    table.select(*[F.col(f.name) if f.name in table.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]) \
        .coalesce(1).write.mode("append").parquet(path)


def plain_versions(rows):
    """Versions over all rows at once."""
    best = {}
    for review, user, business, stars, text, date in rows:
        if None not in (review, user, business, stars, date) and 1 <= stars <= 5:
            value = (text is not None, text or "", user, business, stars)
            best[review, date] = max(best.get((review, date), ()), value)
    out = []
    for (review, date), (has_text, text, user, business, stars) in best.items():
        later = [d for r, d in best if r == review and d > date]
        out.append((review, user, business, stars, text if has_text else None, date, min(later, default=None)))
    return sorted(out, key=repr)


def test_versions_in_any_order_and_after_restarts(spark, tmp_path):
    batches = [
        [("r1", "a", "x", 4.0, "third", day(9)), ("r1", "a", "x", 2.0, "first", day(1)), ("r2", "b", "y", 5.0, None, day(2))],
        [("r1", "a", "x", 3.0, "second", day(5)), ("r2", "b", "y", 5.0, "", day(2)), (None, "b", "y", 5.0, "no id", day(3))],
        [("r1", "a", "x", 3.0, "second", day(5)), ("r1", "a", "x", 9.0, "bad stars", day(6)), ("r3", "c", "y", 1.0, None, day(4))],
        [("r1", "a", "x", 1.0, "second, greater", day(5)), ("r1", "a", "x", 1.0, "before all", day(0)), ("r3", "c", "y", 1.0, "t", None)],
    ]
    source, out, checkpoint = (str(tmp_path / n) for n in ("in", "out", "checkpoint"))
    for n, batch in enumerate(batches):
        write_rows(spark, batch, "review_id string, user_id string, business_id string, stars double, text string, date timestamp", REVIEWS, source)
        start_review_versions(review_stream(spark, source), out, checkpoint, available_now=True).awaitTermination()
        got = sorted((tuple(r) for r in read_review_versions(spark, out).collect()), key=repr)
        assert got == plain_versions([r for b in batches[:n + 1] for r in b])
    unchanged = spark.read.parquet(f"{out}/batch_id=2")
    assert {r.review_id for r in unchanged.collect()} == {"r3"}
    past = reviews_as_of(read_review_versions(spark, out), "2021-03-03 00:00:00")
    assert {(r.review_id, r.text) for r in past.collect()} == {("r1", "first"), ("r2", "")}


def test_versions_are_kept_without_a_python_call_per_review(spark, tmp_path):
    source = str(tmp_path / "in")
    write_rows(spark, [("r1", "a", "x", 4.0, "t", day(1))], "review_id string, user_id string, business_id string, stars double, text string, date timestamp", REVIEWS, source)
    plan = changed_versions(review_stream(spark, source))._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "Pandas" not in plan


def run_members(spark, tmp_path, steps, delay=None):
    """Feed (members, reviews) step by step, restarting the stream each time; return the result and the rows in state."""
    users, reviews, out, checkpoint = (str(tmp_path / n) for n in ("users", "reviews", "out", "checkpoint"))
    for joined, written in steps:
        write_rows(spark, joined, "user_id string, member_since timestamp", USERS, users)
        write_rows(spark, written, "user_id string, review_id string, date timestamp", REVIEWS, reviews)
        query = start_new_member_reviews(member_stream(spark, users), review_stream(spark, reviews), out, checkpoint,
                                         available_now=True, delay=delay)
        query.awaitTermination()
    found = sorted(tuple(r) for r in read_new_member_reviews(spark, out).collect())
    return found, query.lastProgress["stateOperators"][0]["numRowsTotal"]


def test_members_and_reviews_meet_whichever_comes_first(spark, tmp_path):
    found, _ = run_members(spark, tmp_path, [
        ([("a", day(0)), ("a", day(0)), ("late", day(3))], [("b", "r1", day(12)), ("b", "r2", day(9.9)), ("a", "r3", day(30)), ("nobody", "r4", day(1))]),
        ([("b", day(10)), ("A", day(0))], [("a", "r5", day(30.001)), ("a", "r6", None), ("late", "r7", day(40))]),
        ([("a", day(0))], [("a", "r8", day(0)), ("a", "r8", day(0)), ("a", "r3", day(30))]),
    ])
    assert found == [("a", day(0), day(0), 2), ("b", day(10), day(12), 1)]


def test_a_delay_drops_old_state(spark, tmp_path):
    steps = [([(f"m{n}", day(n * 100))], [(f"m{n}", f"r{n}", day(n * 100 + 1))]) for n in range(4)]
    (tmp_path / "kept").mkdir()
    (tmp_path / "dropped").mkdir()
    found, kept = run_members(spark, tmp_path / "kept", steps)
    again, left = run_members(spark, tmp_path / "dropped", steps, delay="2 days")
    assert found == again == [(f"m{n}", day(n * 100), day(n * 100 + 1), 1) for n in range(4)]
    assert left < kept == 8
