"""Frequent-itemset queries over the visit log, and the SON mining jobs.

Supports follow the data: a share of the basket count, rounded up, and at
least 2, so results neither vanish nor explode as the tables grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from revmine.operators import itemsets as ops
from revmine.session import materialize
from revmine.sources import loaders, sinks
from revmine.sources.readers import read_interactions, read_named

# Support as a percentage of the basket count (member baskets, business
# baskets, and member baskets with more than QUALIFY_K rows), with a floor
# that keeps very small tables from listing every subset of a few baskets.
USER_SUPPORT_PERCENT = 3
BUSINESS_SUPPORT_PERCENT = 10
QUALIFIED_SUPPORT_PERCENT = 3
USER_SUPPORT_FLOOR = 3
BUSINESS_SUPPORT_FLOOR = 6
QUALIFY_K = 5
CHUNKS = 2
RULE_SUPPORT = 10
CANDIDATE_SUPPORT = 10
RULE_CONFIDENCE = 0.5


def scaled_support(n_baskets: int, percent: int, floor: int) -> int:
    """``percent`` of the baskets, rounded up, at least ``floor``."""
    return max(floor, (percent * n_baskets + 99) // 100)


def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaders.load_interactions(read_named(spark, data_dir, "interactions"))


def _user_pairs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    pairs = ops.basket_items(_visits(spark, data_dir), "user_id", "business_id")
    return pairs, scaled_support(ops.count_baskets(pairs), USER_SUPPORT_PERCENT, USER_SUPPORT_FLOOR)


def _business_pairs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    pairs = ops.basket_items(_visits(spark, data_dir), "business_id", "user_id")
    return pairs, scaled_support(ops.count_baskets(pairs), BUSINESS_SUPPORT_PERCENT,
                                 BUSINESS_SUPPORT_FLOOR)


def _qualified_pairs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    visits = ops.qualified_visits(_visits(spark, data_dir), QUALIFY_K)
    pairs = ops.basket_items(visits, "user_id", "business_id")
    return pairs, scaled_support(ops.count_baskets(pairs), QUALIFIED_SUPPORT_PERCENT,
                                 USER_SUPPORT_FLOOR)


def baskets_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.baskets(_visits(spark, data_dir), "user_id", "business_id")


def baskets_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.baskets(_visits(spark, data_dir), "business_id", "user_id")


def qualified_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.qualified_baskets(_visits(spark, data_dir), QUALIFY_K)


def frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs, s = _user_pairs(spark, data_dir)
    return ops.frequent_items(pairs, s)


def frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs, s = _user_pairs(spark, data_dir)
    return ops.frequent_pairs(pairs, s)


def extend_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs, s = _user_pairs(spark, data_dir)
    return ops.extend_itemsets(ops.frequent_pairs(pairs, s))


def extend_itemsets_all_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of three or more businesses that may be frequent, judging by their subsets."""
    pairs = ops.basket_items(_visits(spark, data_dir), "user_id", "business_id")
    return ops.extend_itemsets_all_sizes(materialize(ops.frequent_itemsets(pairs, CANDIDATE_SUPPORT), "frequent"))


def son_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs, s = _user_pairs(spark, data_dir)
    return ops.son(pairs, s, CHUNKS)[0].select("itemset", "size")


def itemset_support(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs, s = _user_pairs(spark, data_dir)
    return ops.son(pairs, s, CHUNKS)[0]


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs, s = _user_pairs(spark, data_dir)
    return ops.frequent_itemsets(pairs, s)


def frequent_itemsets_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs, s = _business_pairs(spark, data_dir)
    return ops.frequent_itemsets(pairs, s)


def frequent_itemsets_qualified(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs, s = _qualified_pairs(spark, data_dir)
    return ops.frequent_itemsets(pairs, s)


def son_user_baskets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs, s = _user_pairs(spark, data_dir)
    return ops.son(pairs, s, CHUNKS)[1]


def son_business_baskets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs, s = _business_pairs(spark, data_dir)
    return ops.son(pairs, s, CHUNKS)[1]


def son_qualified_baskets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs, s = _qualified_pairs(spark, data_dir)
    return ops.son(pairs, s, CHUNKS)[1]


def association_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = ops.basket_items(_visits(spark, data_dir), "user_id", "business_id")
    return ops.association_rules(pairs, RULE_SUPPORT, RULE_CONFIDENCE)


def run_association_rules_job(spark: SparkSession, support: int, confidence: float,
                              visits_path: str, out_path: str) -> None:
    """Mine rules from the visit log and write them as Parquet, strongest first."""
    visits = loaders.load_interactions(read_interactions(spark, visits_path))
    rules = ops.association_rules(ops.basket_items(visits, "user_id", "business_id"), support, confidence)
    rules.orderBy(F.desc("lift"), "antecedent", "consequent").write.mode("overwrite").parquet(out_path)


def itemset_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs, s = _user_pairs(spark, data_dir)
    counted, frequent = ops.son(pairs, s, CHUNKS)
    return ops.itemset_report_lines(counted, frequent)


def run_son_job(spark: SparkSession, case: int, support: int, visits_path: str,
                out_path: str, k: int | None = None, chunks: int = CHUNKS) -> DataFrame:
    """Mine the visit log with SON and write the text report.

    ``case`` 1 mines member baskets of businesses, case 2 business baskets of
    members. With ``k``, only members with more than ``k`` visit rows count.
    Returns the frequent itemsets.
    """
    visits = loaders.load_interactions(read_interactions(spark, visits_path))
    if k is not None:
        visits = ops.qualified_visits(visits, k)
    basket_col, item_col = (("user_id", "business_id") if case == 1
                            else ("business_id", "user_id"))
    pairs = ops.basket_items(visits, basket_col, item_col)
    counted, frequent = ops.son(pairs, support, chunks)
    sinks.write_lines(ops.report_text(ops.itemset_report_lines(counted, frequent)), out_path)
    return frequent


# --- reference SQL over the same tables (DuckDB dialect) ----------------------

_VISITS = """
visits AS (SELECT user_id, business_id FROM interactions
           WHERE user_id IS NOT NULL AND business_id IS NOT NULL
             AND NOT (user_id = 'user_id' AND business_id = 'business_id'))"""


def _pairs_cte(basket: str, item: str, percent: int, floor: int, k: int | None = None) -> str:
    source = "visits"
    extra = ""
    if k is not None:
        extra = f""",
q AS (SELECT * FROM visits WHERE {basket} IN
      (SELECT {basket} FROM visits GROUP BY {basket} HAVING count(*) > {k}))"""
        source = "q"
    return f"""{_VISITS}{extra},
p AS (SELECT DISTINCT {basket} AS basket, {item} AS item FROM {source}),
sup AS (SELECT greatest({floor}, ({percent} * count(DISTINCT basket) + 99) // 100) AS s FROM p)"""


def _baskets_sql(basket: str, item: str, k: int | None = None) -> str:
    having = f"HAVING count(*) > {k}" if k is not None else ""
    return f"""WITH {_VISITS}
SELECT {basket}, list_sort(list(DISTINCT {item})) AS items, count(*) AS n_rows
FROM visits GROUP BY {basket} {having}"""


BASKETS_BY_USER_SQL = _baskets_sql("user_id", "business_id")
BASKETS_BY_BUSINESS_SQL = _baskets_sql("business_id", "user_id")
QUALIFIED_BASKETS_SQL = _baskets_sql("user_id", "business_id", QUALIFY_K)

_USER_PAIRS = _pairs_cte("user_id", "business_id", USER_SUPPORT_PERCENT, USER_SUPPORT_FLOOR)

FREQUENT_ITEMS_SQL = f"""WITH {_USER_PAIRS}
SELECT item, count(*) AS support FROM p GROUP BY item
HAVING count(*) >= (SELECT s FROM sup)"""

FREQUENT_PAIRS_SQL = f"""WITH {_USER_PAIRS}
SELECT a.item AS item_1, b.item AS item_2, count(*) AS support
FROM p a JOIN p b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item HAVING count(*) >= (SELECT s FROM sup)"""

EXTEND_ITEMSETS_SQL = f"""WITH {_USER_PAIRS},
fp AS (SELECT a.item AS i1, b.item AS i2
       FROM p a JOIN p b ON a.basket = b.basket AND a.item < b.item
       GROUP BY a.item, b.item HAVING count(*) >= (SELECT s FROM sup))
SELECT [x.i1, x.i2, y.i2] AS itemset
FROM fp x JOIN fp y ON x.i1 = y.i1 AND x.i2 < y.i2
JOIN fp z ON z.i1 = x.i2 AND z.i2 = y.i2"""


def _all_frequent_sql(pairs_cte: str) -> str:
    # Level-wise: extend each frequent set by a larger frequent item and keep
    # the sets contained in at least s baskets.
    return f"""WITH RECURSIVE {pairs_cte},
bk AS (SELECT basket, list(item) AS items FROM p GROUP BY basket),
f1 AS (SELECT item FROM p GROUP BY item HAVING count(*) >= (SELECT s FROM sup)),
lv(itemset) AS (
  SELECT [item] FROM f1
  UNION ALL
  SELECT c.itemset FROM (
    SELECT list_append(l.itemset, f1.item) AS itemset
    FROM lv l JOIN f1 ON f1.item > l.itemset[len(l.itemset)]) c
  JOIN bk ON list_has_all(bk.items, c.itemset)
  GROUP BY c.itemset HAVING count(*) >= (SELECT s FROM sup))
SELECT lv.itemset, CAST(len(lv.itemset) AS INTEGER) AS size, count(*) AS support
FROM lv JOIN bk ON list_has_all(bk.items, lv.itemset)
GROUP BY lv.itemset"""


FREQUENT_ITEMSETS_SQL = _all_frequent_sql(_USER_PAIRS)
FREQUENT_ITEMSETS_BY_BUSINESS_SQL = _all_frequent_sql(
    _pairs_cte("business_id", "user_id", BUSINESS_SUPPORT_PERCENT, BUSINESS_SUPPORT_FLOOR))
FREQUENT_ITEMSETS_QUALIFIED_SQL = _all_frequent_sql(
    _pairs_cte("user_id", "business_id", QUALIFIED_SUPPORT_PERCENT, USER_SUPPORT_FLOOR,
               QUALIFY_K))
SON_USER_BASKETS_JOB_SQL = FREQUENT_ITEMSETS_SQL
SON_BUSINESS_BASKETS_JOB_SQL = FREQUENT_ITEMSETS_BY_BUSINESS_SQL
SON_QUALIFIED_BASKETS_JOB_SQL = FREQUENT_ITEMSETS_QUALIFIED_SQL

EXTEND_ITEMSETS_ALL_SIZES_SQL = f"""
WITH f AS ({_all_frequent_sql(_pairs_cte("user_id", "business_id", 0, CANDIDATE_SUPPORT))}),
c AS (SELECT list_append(a.itemset, b.itemset[-1]) AS itemset FROM f a JOIN f b
      ON a.size = b.size AND a.size >= 2 AND a.itemset[:-2] = b.itemset[:-2] AND a.itemset[-1] < b.itemset[-1]),
s AS (SELECT itemset, unnest(range(1, len(itemset) + 1)) AS gap FROM c)
SELECT s.itemset, CAST(len(s.itemset) AS INTEGER) AS size
FROM s JOIN f ON f.itemset = list_concat(s.itemset[1:gap - 1], s.itemset[gap + 1:])
GROUP BY s.itemset HAVING count(*) = len(s.itemset)"""
