"""CSV text files whose headers have any names and recur."""

from revmine.sources.text_files import import_ratings, import_visits


def test_headers_are_recognised_by_the_first_line(spark, tmp_path):
    folder = tmp_path / "in"
    (folder / "more").mkdir(parents=True)
    (folder / "a.csv").write_text("member,place,rating\nu1,b1,4\nmember,place,rating\nu,b,s\n u2 ,\"b,2\",3.5,x,y\nu1,b1,4\n")
    (folder / "more" / "b.csv").write_text("u,b,s\nmember,place,rating\nu3,b3\nu4,,2\n\nu5,b5,nan\nu6,b6,1e999\nu,b,s\nu7,b7, 5")
    (folder / "empty.csv").write_text("")
    ratings, counts = import_ratings(spark, str(folder), str(tmp_path / "out"))
    assert sorted(tuple(r) for r in ratings.collect()) == [(" u2 ", "b,2", 3.5), ("u1", "b1", 4.0), ("u1", "b1", 4.0), ("u7", "b7", 5.0)]
    assert counts == {"header": 4, "incomplete": 7, "rating": 4}


def test_long_files_are_read_in_several_blocks(spark, tmp_path):
    (tmp_path / "in").mkdir()
    lines = [f"u{i},b{i % 7},{i % 5 + 1}" if i % 100 else "who,where,how" for i in range(20_000)]
    (tmp_path / "in" / "long.csv").write_text("\n".join(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        ratings, counts = import_ratings(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert counts == {"header": 200, "incomplete": 0, "rating": 19_800}
    assert ratings.distinct().count() == 19_800


def test_visits_come_from_the_first_two_fields(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("user_id,business_id\nu1,b1\nu1,b1\nu2\n,b3\nuser_id,business_id\n u3 ,b3")
    (tmp_path / "in" / "b.csv").write_text("user_id,business_id,stars\nu4,b4,5\nu5,,1\n\nu6,b6,1,x,y\nuser_id,b7,2\n")
    visits, counts = import_visits(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted(map(tuple, visits.collect())) == [(" u3 ", "b3"), ("u1", "b1"), ("u1", "b1"), ("u4", "b4"), ("u6", "b6"), ("user_id", "b7")]
    assert counts == {"header": 3, "incomplete": 4, "visit": 6}
