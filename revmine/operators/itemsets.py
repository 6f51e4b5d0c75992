"""Frequent itemsets: baskets, Apriori levels, SON and FP-Growth.

Itemsets are sorted ``array<string>`` at every size. The level-wise miner
keeps one row per (basket, frequent itemset) occurrence; the occurrences of
size k+1 come from joining the size-k occurrences of one basket on their
common (k-1)-prefix, so no basket is ever collected into one row and every
step is a shuffle join or a map-side-combined count. Each level is written
to the checkpoint folder, which bounds the lineage and lets the next join see
exact sizes.

SON (Savasere, Omiecinski and Navathe, 1995) runs the same levels per chunk
with a threshold scaled to the chunk; the union of locally frequent sets is
closed under subsets, so the second pass counts it with the same join,
restricted to candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmine.functions.columns import chunk_of
from revmine.operators.ids import dense_index
from revmine.session import materialize


# --- baskets -------------------------------------------------------------------

def basket_items(visits: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Distinct (basket, item) rows; null ids dropped."""
    return (visits.where(F.col(basket_col).isNotNull() & F.col(item_col).isNotNull())
            .select(F.col(basket_col).alias("basket"), F.col(item_col).alias("item"))
            .distinct())


def baskets(visits: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """One row per basket: its distinct items sorted, and its row count with repeats."""
    return (visits.where(F.col(basket_col).isNotNull() & F.col(item_col).isNotNull())
            .groupBy(basket_col)
            .agg(F.array_sort(F.collect_set(item_col)).alias("items"),
                 F.count(F.lit(1)).alias("n_rows")))


def qualified_visits(visits: DataFrame, k: int, basket_col: str = "user_id",
                     item_col: str = "business_id") -> DataFrame:
    """Visit rows of baskets with strictly more than ``k`` rows, repeats counted."""
    clean = visits.where(F.col(basket_col).isNotNull() & F.col(item_col).isNotNull())
    keep = (clean.groupBy(basket_col).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > k).select(basket_col))
    return clean.join(keep, basket_col, "left_semi")


def qualified_baskets(visits: DataFrame, k: int, basket_col: str = "user_id",
                      item_col: str = "business_id") -> DataFrame:
    """Baskets with strictly more than ``k`` rows (not distinct items)."""
    return baskets(visits, basket_col, item_col).where(F.col("n_rows") > k)


def count_baskets(pairs: DataFrame) -> int:
    return pairs.select("basket").distinct().count()


# --- levels ----------------------------------------------------------------------

def _singletons(pairs: DataFrame) -> DataFrame:
    """Size-1 occurrences: (basket, itemset, prefix, last)."""
    return pairs.select("basket", *([c for c in ("chunk",) if c in pairs.columns]),
                        F.array("item").alias("itemset"),
                        F.array().cast("array<string>").alias("prefix"),
                        F.col("item").alias("last"))


def _grow(occ: DataFrame) -> DataFrame:
    """Occurrences of size k+1 from two size-k occurrences sharing basket and prefix."""
    extra = [c for c in ("chunk",) if c in occ.columns]
    left = occ.select("basket", *extra, "prefix", F.col("last").alias("x"))
    right = occ.select("basket", "prefix", F.col("last").alias("y"))
    joined = left.join(right, ["basket", "prefix"]).where(F.col("x") < F.col("y"))
    new_prefix = F.concat("prefix", F.array("x"))
    return joined.select("basket", *extra,
                         F.concat(new_prefix, F.array("y")).alias("itemset"),
                         new_prefix.alias("prefix"), F.col("y").alias("last"))


def _with_size(df: DataFrame) -> DataFrame:
    return df.withColumn("size", F.size("itemset").cast("int"))


def _is_empty(df: DataFrame) -> bool:
    return df.isEmpty()


def apriori(pairs: DataFrame, support: int, max_size: int | None = None) -> DataFrame:
    """Every itemset in at least ``support`` baskets: itemset, size, support.

    Baskets, items and frequent itemsets have numbers, as every level moves them
    many times: an itemset is the number of the set without its last item, and
    that item. Items are numbered in the order of their ids.
    """
    kept = materialize(pairs.join(frequent_items(pairs, support).select("item"), "item", "left_semi"), "itemsets-kept")
    items, owners = (materialize(dense_index(kept, c), "itemsets-codes") for c in ("item", "basket"))
    grown = materialize(kept.join(items.withColumnRenamed("code", "last"), "item").join(owners, "basket")
                        .select(F.col("code").alias("basket"), F.lit(-1).cast("bigint").alias("prefix"), "last"), "itemsets-occurrences")
    levels = []
    while max_size is None or len(levels) < max_size:
        frequent = materialize(grown.groupBy("prefix", "last").agg(F.count(F.lit(1)).alias("support"))
                               .where(F.col("support") >= support).withColumn("set", F.monotonically_increasing_id()), "itemsets-frequent")
        if _is_empty(frequent):
            break
        named = frequent.join(items.withColumnRenamed("code", "last"), "last").withColumn("itemset", F.array("item"))
        if levels:
            named = named.join(levels[-1].select(F.col("set").alias("prefix"), F.col("itemset").alias("start")), "prefix") \
                .withColumn("itemset", F.concat("start", "itemset"))
        levels.append(materialize(named.select("set", "itemset", "support"), "itemsets-level"))
        occ = materialize(grown.join(frequent.drop("support"), ["prefix", "last"]), "itemsets-occurrences")
        longer = occ.select("basket", "prefix", F.col("last").alias("next"))
        grown = (occ.join(longer, ["basket", "prefix"]).where("last < next")
                 .select("basket", F.col("set").alias("prefix"), F.col("next").alias("last")))
    if not levels:
        return _empty_itemsets(pairs)
    return _union_levels(levels, ["itemset", "support"]).transform(_with_size) \
        .select("itemset", "size", "support")


def _union_levels(levels: list[DataFrame], cols: list[str]) -> DataFrame:
    if not levels:
        return None
    out = levels[0].select(*cols)
    for lv in levels[1:]:
        out = out.unionByName(lv.select(*cols))
    return out


def _empty_itemsets(pairs: DataFrame, with_support: bool = True) -> DataFrame:
    cols = [F.array().cast("array<string>").alias("itemset"), F.lit(0).cast("int").alias("size")]
    if with_support:
        cols.append(F.lit(0).cast("bigint").alias("support"))
    return pairs.limit(0).select(*cols)


# --- the four building blocks -----------------------------------------------------

def frequent_items(pairs: DataFrame, support: int) -> DataFrame:
    """Items in at least ``support`` baskets: item, support."""
    return (pairs.groupBy("item").agg(F.count(F.lit(1)).alias("support"))
            .where(F.col("support") >= support))


def frequent_pairs(pairs: DataFrame, support: int) -> DataFrame:
    """Pairs item_1 < item_2 in at least ``support`` baskets, from frequent items only."""
    keep = frequent_items(pairs, support).select("item")
    pruned = pairs.join(keep, "item", "left_semi")
    a = pruned.select("basket", F.col("item").alias("item_1"))
    b = pruned.select("basket", F.col("item").alias("item_2"))
    return (a.join(b, "basket").where(F.col("item_1") < F.col("item_2"))
            .groupBy("item_1", "item_2").agg(F.count(F.lit(1)).alias("support"))
            .where(F.col("support") >= support))


def extend_itemsets(level: DataFrame) -> DataFrame:
    """Size-3 candidates all of whose pairs are in ``level`` (item_1, item_2 columns).

    Two pairs sharing their first item propose a triple; a semi join keeps
    it only when its last two items form a pair of the level too.
    """
    a = level.select(F.col("item_1").alias("x"), F.col("item_2").alias("y"))
    b = level.select(F.col("item_1").alias("x"), F.col("item_2").alias("z"))
    triples = a.join(b, "x").where(F.col("y") < F.col("z"))
    closing = level.select(F.col("item_1").alias("y"), F.col("item_2").alias("z"))
    return (triples.join(closing, ["y", "z"], "left_semi")
            .select(F.array("x", "y", "z").alias("itemset")))


def _numbered_sets(frequent: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sets of two items or more as sorted numbers (itemset), and each item's number (item, number).

    Items are numbered in the order of how many pairs they are in.
    """
    sets = materialize(frequent.where(F.size("itemset") >= 2).select("itemset", F.monotonically_increasing_id().alias("set")), "extend-sets")
    members = sets.select("set", F.size("itemset").alias("size"), F.explode("itemset").alias("item"))
    often = members.groupBy("item").agg(F.count_if(F.col("size") == 2).alias("n"))
    numbers = materialize(dense_index(often, "item", code_col="number", order_first="n").select("item", "number"), "extend-numbers")
    known = members.join(numbers, "item").groupBy("set").agg(F.array_sort(F.collect_list("number")).alias("itemset"))
    return materialize(known.select("itemset"), "extend-known"), numbers


def _unions(known: DataFrame) -> DataFrame:
    """The union (candidate) of every two sorted sets that differ in their last item only."""
    parts = known.select("itemset", F.expr("slice(itemset, 1, size(itemset) - 1)").alias("prefix"), F.element_at("itemset", -1).alias("last"))
    return (parts.join(parts.select("prefix", F.col("last").alias("next")), "prefix").where("last < next")
            .select(F.array_append("itemset", F.col("next")).alias("candidate")))


def extend_itemsets_all_sizes(frequent: DataFrame) -> DataFrame:
    """Candidates of every size from three up whose subsets one item smaller are all in ``frequent``.

    ``frequent`` has sorted arrays in ``itemset``, of any sizes. Two sets that differ in their last
    item only propose their union; its other subsets are then looked up. Items with many pairs come
    last in a set, or else all pairs of a popular item would propose unions with each other.
    """
    known, numbers = _numbered_sets(frequent)
    others = (_unions(known).withColumn("at", F.explode(F.expr("sequence(1, size(candidate) - 2)")))
              .withColumn("itemset", F.expr("concat(slice(candidate, 1, at - 1), slice(candidate, at + 1, size(candidate)))")))
    found = (others.join(known, "itemset", "left_semi").groupBy("candidate").agg(F.count(F.lit(1)).alias("n"))
             .where("n = size(candidate) - 2").select("candidate", F.explode("candidate").alias("number")))
    return (found.join(numbers, "number").groupBy("candidate").agg(F.array_sort(F.collect_list("item")).alias("itemset"))
            .select("itemset", F.size("itemset").alias("size")))


# --- SON ---------------------------------------------------------------------------

def son_candidates(pairs: DataFrame, support: int, chunks: int = 2) -> DataFrame:
    """Itemsets frequent in some chunk at a threshold scaled to the chunk.

    A basket's chunk is the MD5-prefix hash of its id modulo ``chunks``. A set
    is locally frequent in chunk k when ``n_k(X) * N >= support * N_k``, an
    integer test, so the candidates do not depend on partitioning.
    """
    chunked = pairs.withColumn("chunk", chunk_of(F.col("basket"), chunks))
    thresholds = _chunk_thresholds(chunked, support)
    grown = _singletons(chunked)
    levels = []
    while True:
        local = (grown.groupBy("chunk", "itemset").agg(F.count(F.lit(1)).alias("n"))
                 .join(thresholds, "chunk")
                 .where(F.col("n") * F.col("n_total") >= F.col("need"))
                 .select("chunk", "itemset"))
        occ = materialize(grown.join(local, ["chunk", "itemset"], "left_semi"),
                          "son-occurrences")
        if _is_empty(occ):
            break
        levels.append(occ.select("itemset"))
        grown = _grow(occ)
    if not levels:
        return _empty_itemsets(pairs, with_support=False)
    return _union_levels(levels, ["itemset"]).distinct().transform(_with_size) \
        .select("itemset", "size")


def itemset_support(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Support of every candidate over all baskets, zero included.

    Occurrences grow level by level: a set's from those of the two sets that lack
    its last or second-last item, so these are followed too, candidates or not.
    Items are compared as whole ids.
    """
    cands = candidates.select(F.array_sort("itemset").alias("itemset"), F.size("itemset").cast("int").alias("size"))
    cands = materialize(cands, "son-candidates")
    max_size = cands.agg(F.max("size")).first()[0] or 0
    levels = {max_size: cands.where(F.col("size") == max_size).select("itemset")}
    for size in range(max_size - 1, 0, -1):
        above, own = levels[size + 1], cands.where(F.col("size") == size).select("itemset")
        levels[size] = materialize(
            own.union(above.select(F.slice("itemset", 1, size)))
            .union(above.select(F.concat(F.slice("itemset", 1, size - 1), F.slice("itemset", size + 1, 1)))).distinct(),
            "son-followed")
    occ = _singletons(pairs)
    counted = []
    size = 1
    while size <= max_size:
        occ = materialize(occ.join(levels[size], "itemset", "left_semi"), "son-support-occurrences")
        counted.append(occ.groupBy("itemset").agg(F.count(F.lit(1)).alias("support")))
        size += 1
        if size <= max_size:
            occ = _grow(occ)
    if not counted:
        return cands.withColumn("support", F.lit(0).cast("bigint"))
    supports = _union_levels(counted, ["itemset", "support"])
    return (cands.join(supports, "itemset", "left")
            .select("itemset", "size",
                    F.coalesce("support", F.lit(0)).cast("bigint").alias("support")))


def son(pairs: DataFrame, support: int, chunks: int = 2) -> tuple[DataFrame, DataFrame]:
    """SON's two passes, fused level by level: (candidates with support, frequent).

    At each size the grown occurrences over all baskets are counted per
    chunk; the sets locally frequent in some chunk are that size's
    candidates, and their occurrences over all baskets give both their
    total support and the next size's occurrences. A locally frequent set's
    subsets are candidates too, so no occurrence of a candidate is missed.
    """
    chunked = pairs.withColumn("chunk", chunk_of(F.col("basket"), chunks))
    thresholds = _chunk_thresholds(chunked, support)
    grown = _singletons(chunked)
    counted = []
    while True:
        candidates = (grown.groupBy("chunk", "itemset").agg(F.count(F.lit(1)).alias("n"))
                      .join(thresholds, "chunk")
                      .where(F.col("n") * F.col("n_total") >= F.col("need"))
                      .select("itemset").distinct())
        occ = materialize(grown.join(candidates, "itemset", "left_semi"), "son-occurrences")
        if _is_empty(occ):
            break
        counted.append(occ.groupBy("itemset").agg(F.count(F.lit(1)).alias("support")))
        grown = _grow(occ)
    if not counted:
        empty = _empty_itemsets(pairs)
        return empty, empty
    result = materialize(_union_levels(counted, ["itemset", "support"]).transform(_with_size)
                         .select("itemset", "size", "support"), "son-counted")
    return result, result.where(F.col("support") >= support)


def _chunk_thresholds(chunked: DataFrame, support: int) -> DataFrame:
    """Per chunk: ``support * N_k`` and ``N``; one row per chunk, broadcast."""
    sizes = (chunked.select("basket", "chunk").distinct().groupBy("chunk")
             .agg(F.count(F.lit(1)).alias("n_chunk")))
    sizes = materialize(sizes, "son-chunk-sizes")
    total = sizes.agg(F.sum("n_chunk").alias("n_total"))
    return F.broadcast(sizes.crossJoin(total).select(
        "chunk", (F.lit(support) * F.col("n_chunk")).alias("need"), "n_total"))


# --- any-size frequent itemsets ----------------------------------------------------------

def fpgrowth(pairs: DataFrame, support: int, num_partitions: int | None = None) -> DataFrame:
    """Frequent itemsets by Spark ML's parallel FP-Growth."""
    from pyspark.ml.fpm import FPGrowth

    basket_sets = pairs.groupBy("basket").agg(F.collect_set("item").alias("items"))
    n = basket_sets.count()
    if n == 0 or support > n:
        return _empty_itemsets(pairs)
    model = FPGrowth(itemsCol="items", minSupport=(support - 0.5) / n, minConfidence=1.0)
    if num_partitions:
        model = model.setNumPartitions(num_partitions)
    found = model.fit(basket_sets).freqItemsets
    return found.select(F.array_sort("items").alias("itemset"),
                        F.size("items").cast("int").alias("size"),
                        F.col("freq").cast("bigint").alias("support"))


def frequent_itemsets(pairs: DataFrame, support: int, method: str = "apriori",
                      chunks: int = 2) -> DataFrame:
    """Every itemset with support >= ``support``: itemset, size, support.

    ``method`` is ``apriori`` (level-wise joins), ``fpgrowth`` (Spark ML's
    parallel FP-Growth, whose trees are as deep as the longest basket and fail
    on baskets of thousands of frequent items) or ``son`` (two passes over
    ``chunks`` chunks); all give the same rows.
    """
    if method == "apriori":
        return apriori(pairs, support)
    if method == "son":
        return son(pairs, support, chunks)[1]
    if method == "fpgrowth":
        return fpgrowth(pairs, support)
    raise ValueError(f"unknown method {method!r}")


def association_rules(pairs: DataFrame, support: int, confidence: float) -> DataFrame:
    """Rules "baskets with ``antecedent`` also hold ``consequent``", with one consequent.

    ``support`` counts the baskets with both sides, ``confidence`` is its share of those with
    the antecedent, and ``lift`` is confidence over the consequent's share of all baskets.
    Every subset of a frequent itemset is frequent, so the itemset table holds all counts.
    """
    found = materialize(frequent_itemsets(pairs, support), "rule-itemsets")
    split = (found.where("size > 1").select("itemset", "support", F.explode("itemset").alias("consequent"))
             .withColumn("antecedent", F.array_remove("itemset", F.col("consequent"))))
    left = found.select(F.col("itemset").alias("antecedent"), F.col("support").alias("n_left"))
    right = found.where("size = 1").select(F.col("itemset")[0].alias("consequent"), F.col("support").alias("n_right"))
    return (split.join(left, "antecedent").withColumn("confidence", F.col("support") / F.col("n_left"))
            .where(F.col("confidence") >= confidence).join(right, "consequent")
            .select("antecedent", "consequent", "support", "confidence",
                    (F.col("confidence") * count_baskets(pairs) / F.col("n_right")).alias("lift")))


# --- text report ---------------------------------------------------------------------

def _itemset_text(itemset: Column) -> Column:
    return F.concat(F.lit("('"), F.array_join(itemset, "', '"), F.lit("')"))


CANDIDATES_SECTION = "Candidates:"
FREQUENT_SECTION = "Frequent Itemsets:"


def itemset_report_lines(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """One row per section and itemset size: the sorted itemsets of that size as text."""
    sections = (candidates.select(F.lit(CANDIDATES_SECTION).alias("section"), "itemset", "size")
                .unionByName(frequent.select(F.lit(FREQUENT_SECTION).alias("section"),
                                             "itemset", "size")))
    return (sections.groupBy("section", "size")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list("itemset")),
                                          _itemset_text), ",").alias("line"))
            .select("section", F.col("size").cast("int").alias("size"), "line"))


def report_text(lines: DataFrame) -> DataFrame:
    """Report lines in file order: each section header, then each line and a blank line."""
    order = F.when(F.col("section") == CANDIDATES_SECTION, 0).otherwise(1)
    headers = lines.sparkSession.createDataFrame(
        [(name, 0, 0, name) for name in (CANDIDATES_SECTION, FREQUENT_SECTION)],
        "section string, size int, part int, value string")
    body = lines.select("section", "size", F.lit(1).alias("part"), F.col("line").alias("value"))
    blank = lines.select("section", "size", F.lit(2).alias("part"), F.lit("").alias("value"))
    return (headers.unionByName(body).unionByName(blank)
            .orderBy(order, "size", "part").select("value"))
