"""Bouts over a stream: rows in order, late and too late, and a restart."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from revmine.sources.schemas import REVIEWS
from revmine.streaming.bouts import read_late_reviews, read_review_bouts, start_review_bouts
from revmine.streaming.reviews import review_stream

START = dt.datetime(2021, 3, 1)


def plain(rows):
    """Bouts over all rows at once."""
    by_user, out = defaultdict(list), []
    for user, review, date in rows:
        if date is not None:
            by_user[user].append((date, review))
    for user, found in by_user.items():
        bout = []
        for date, review in sorted(found):
            if bout and date - bout[-1][0] >= dt.timedelta(hours=168):
                out.append((user, bout[0][0], bout[-1][0], len({r for _, r in bout})))
                bout = []
            bout.append((date, review))
        out.append((user, bout[0][0], bout[-1][0], len({r for _, r in bout})))
    return sorted(out)


def write_rows(spark, rows, path):
    table = spark.createDataFrame(rows, "user_id string, review_id string, date timestamp")
    table.select(*[F.col(f.name) if f.name in table.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in REVIEWS]) \
        .coalesce(1).write.mode("append").parquet(path)


def test_bouts_with_late_rows_and_a_restart(spark, tmp_path):
    day = lambda n: START + dt.timedelta(days=n)
    batches = [
        [("a", "r1", day(0)), ("a", "r2", day(6)), ("b", "r3", day(0)), ("a", "r0", None)],
        [("a", "r4", day(40)), ("b", "r5", day(39.5)), ("b", "r3", day(39.6))],     # closes the bouts of the first days
        [("a", "r6", day(12.9)), ("b", "r7", day(7)), ("a", "r4", day(40)), ("c", "r8", day(41))],  # too late: extends one, starts one
        [("b", "r9", day(3.5)), ("a", "r10", day(47))],                            # too late: joins two; exactly seven days: a new bout
    ]
    source, out, checkpoint = (str(tmp_path / n) for n in ("in", "out", "checkpoint"))
    write_rows(spark, batches[0], source)

    def run():
        query = start_review_bouts(review_stream(spark, source), out, checkpoint, available_now=True)
        query.awaitTermination()
        return sorted(tuple(r) for r in read_review_bouts(spark, out).collect())

    for n, batch in enumerate(batches):
        if n:
            write_rows(spark, batch, source)
        assert run() == plain([r for b in batches[:n + 1] for r in b])
    assert run() == plain([r for b in batches for r in b])
    assert {r.review_id for r in read_late_reviews(spark, out).collect()} == {"r6", "r7", "r9"}
    closed = spark.read.parquet(f"{out}/closed")
    assert {r.user_id for r in closed.collect()} >= {"a", "b"}
