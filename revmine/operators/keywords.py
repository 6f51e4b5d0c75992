"""Words that set one group of texts apart from the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revmine.session import materialize


def distinctive_words(rows: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` words of each ``key`` that are frequent in its texts and that few other keys use.

    A word is a run of letters, lower-cased. Its score is its uses times the logarithm of all keys with
    words over those that use it; words that every key uses are left out, and null texts have none.
    Texts are reduced to counts before anything is joined, so a key with many texts costs little more
    than its vocabulary. Ties go to the smaller word.
    """
    words = rows.select(key, F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    uses = materialize(words.groupBy(key, "word").agg(F.count(F.lit(1)).alias("n_uses")), "word-uses")
    users = uses.groupBy("word").agg(F.count(F.lit(1)).alias("n_keys"))
    total = uses.select(key).distinct().count()
    scored = uses.join(users, "word").withColumn("score", F.col("n_uses") * F.log(F.lit(total) / F.col("n_keys")))
    best = Window.partitionBy(key).orderBy(F.round("score", 9).desc(), "word")
    return (scored.where(F.round("score", 9) > 0).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(key, "rank", "word", "n_uses", "score"))
