"""Files as they come: long and short CSV lines, repeated headers, tables in several parts, odd itemset families."""

import pytest

from revmine.operators import itemsets
from revmine.plans import reviews, streaming
from revmine.sources.readers import read_interactions, read_named, read_ratings


def _write(path, text):
    path.write_text(text)
    return str(path)


def test_csv_takes_fields_by_position(spark, tmp_path):
    path = _write(tmp_path / "visits.csv", "user_id,business_id,city\nu1,b1,x\nu2\nuser_id,business_id,city\nu3,b3\n")
    assert [tuple(r) for r in read_interactions(spark, path).collect()] == [
        ("u1", "b1"), ("u2", None), ("user_id", "business_id"), ("u3", "b3")]


def test_csv_ratings_drop_repeated_headers_and_may_lack_stars(spark, tmp_path):
    path = _write(tmp_path / "ratings.csv", "user_id,business_id,stars\nu1,b1,4\nuser_id,business_id,stars\nu2,b2\n")
    assert [tuple(r) for r in read_ratings(spark, path).collect()] == [("u1", "b1", 4.0), ("u2", "b2", None)]
    wrong = _write(tmp_path / "wrong.csv", "user_id,business_id,stars\nu1,b1,four\n")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        read_ratings(spark, wrong).collect()


def test_stream_reads_a_table_in_several_parts(spark, sf0001, tmp_path):
    read_named(spark, sf0001, "reviews").repartition(3).write.parquet(str(tmp_path / "reviews.parquet"))
    whole = streaming.review_profile_stream(spark, sf0001).collect()
    assert whole and streaming.review_profile_stream(spark, str(tmp_path)).collect() == whole


def test_support_of_a_family_without_its_subsets(spark):
    pairs = spark.createDataFrame([(b, i) for b, items in (("1", "abc"), ("2", "abc"), ("3", "ac")) for i in items], "basket string, item string")
    asked = spark.createDataFrame([(["a", "b"],), (["a", "b", "c"],), (["c", "x"],)], "itemset array<string>")
    got = {tuple(r.itemset): r.support for r in itemsets.itemset_support(pairs, asked).collect()}
    assert got == {("a", "b"): 2, ("a", "b", "c"): 2, ("c", "x"): 0}


def test_report_without_itemsets_keeps_its_headers(spark):
    none = spark.createDataFrame([], "itemset array<string>, size int")
    lines = itemsets.report_text(itemsets.itemset_report_lines(none, none))
    assert [r.value for r in lines.collect()] == ["Candidates:", "Frequent Itemsets:"]


def test_month_trend(spark, tmp_path):
    rows = "('r1','u','b',4D,'2020-01-31 23:59:59'), ('r2','u','b',null,'2020-01-01 00:00:00'), ('r3','u','b',2D,'2020-02-01 00:00:00'), ('r4','u','b',5D,null)"
    spark.sql(f"select review_id, user_id, business_id, stars, 0L useful, 0L funny, 0L cool, '' text, timestamp(d) date "
              f"from values {rows} t(review_id, user_id, business_id, stars, d)").write.parquet(str(tmp_path / "reviews.parquet"))
    got = {str(r.month): (r.n_reviews, r.avg_stars) for r in reviews.review_month_trend(spark, str(tmp_path)).collect()}
    assert got == {"2020-01-01": (2, 4.0), "2020-02-01": (1, 2.0)}
