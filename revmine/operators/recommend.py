"""Rating prediction: baselines, Pearson weights, neighbourhood filtering and ALS.

Every lookup of the classic per-row predictor becomes a join. Weights are
computed only for the (active, neighbour) pairs that some query needs and that
may share two ratings; what all other neighbours add follows from the target's
sums, so the work doesn't grow with all pairs of raters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmine.operators.ids import decode_ids, encode_ids
from revmine.session import materialize

DEFAULT_WEIGHT = 0.1
# Variances at or below this count as zero (constant or single co-ratings).
VARIANCE_EPSILON = 1e-9
SUMS = ("n_common", "sx", "sy", "sxx", "syy", "sxy")


def training_ratings(raw: DataFrame) -> DataFrame:
    """Complete rows only; a repeated (user, business) pair becomes its mean."""
    return (raw.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
                      & F.col("stars").isNotNull())
            .groupBy("user_id", "business_id").agg(F.avg("stars").alias("stars")))


def entity_stats(train: DataFrame, entity_col: str) -> DataFrame:
    return (train.groupBy(entity_col)
            .agg(F.sum("stars").alias("star_sum"), F.count(F.lit(1)).alias("n")))


def leave_one_out(stars: Column, star_sum: Column, n: Column) -> Column:
    """Mean of the entity's other ratings; the rating itself when it is the only one."""
    return F.when(n > 1, (star_sum - stars) / (n - 1)).otherwise(stars)


def split_ratings(reviews: DataFrame) -> DataFrame:
    """Ratings from reviews: user_id, business_id, stars and split.

    A pair's latest valid review counts (the greatest stars among equal dates). Of members with
    several ratings the latest one is for validation (the smallest business_id among equal
    dates); all others are for training.
    """
    valid = reviews.where("user_id is not null and business_id is not null and date is not null "
                          "and stars between 1 and 5")
    ratings = (valid.groupBy("user_id", "business_id").agg(F.max(F.struct("date", "stars")).alias("v"))
               .select("user_id", "business_id", "v.date", "v.stars"))
    age = F.struct(-F.unix_micros("date"), F.col("business_id"))
    held = (ratings.groupBy("user_id").agg(F.min_by("business_id", age).alias("held"), F.count(F.lit(1)).alias("n"))
            .where("n > 1").select("user_id", "held"))
    split = F.when(F.col("business_id") == F.col("held"), "validation").otherwise("train")
    return ratings.join(held, "user_id", "left").select("user_id", "business_id", "stars", split.alias("split"))


def rating_baselines(train: DataFrame, entity_col: str, name: str) -> DataFrame:
    """Each rating with its entity's mean, rating count and leave-one-out mean."""
    stats = entity_stats(train, entity_col)
    return (train.join(stats, entity_col)
            .select("user_id", "business_id", "stars",
                    (F.col("star_sum") / F.col("n")).alias(f"{name}_mean"),
                    F.col("n").alias(f"n_{name}"),
                    leave_one_out(F.col("stars"), F.col("star_sum"), F.col("n"))
                    .alias(f"{name}_loo_mean")))


def pearson(n: Column, sx: Column, sy: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    """Pearson correlation from sums, centred on the co-rated means; 0.1 if a variance is 0."""
    vx = n * sxx - sx * sx
    vy = n * syy - sy * sy
    return (F.when((vx <= VARIANCE_EPSILON) | (vy <= VARIANCE_EPSILON), F.lit(DEFAULT_WEIGHT))
            .otherwise((n * sxy - sx * sy) / F.sqrt(vx * vy)))


def _co_rating_sums(joined: DataFrame, keys: list[str]) -> DataFrame:
    x, y = F.col("rx"), F.col("ry")
    return (joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_common"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(y * y).alias("syy"), F.sum(x * y).alias("sxy"))
        .withColumn("weight", pearson(F.col("n_common"), F.col("sx"), F.col("sy"),
                                      F.col("sxx"), F.col("syy"), F.col("sxy"))))


def pearson_weights(train: DataFrame, entity_col: str, over_col: str) -> DataFrame:
    """Every pair of entities with a co-rated ``over_col``: n_common and weight."""
    a = train.select(F.col(entity_col).alias(f"{entity_col}_1"), over_col,
                     F.col("stars").alias("rx"))
    b = train.select(F.col(entity_col).alias(f"{entity_col}_2"), over_col,
                     F.col("stars").alias("ry"))
    pairs = a.join(b, over_col).where(F.col(f"{entity_col}_1") < F.col(f"{entity_col}_2"))
    keys = [f"{entity_col}_1", f"{entity_col}_2"]
    return _co_rating_sums(pairs, keys).select(*keys, "n_common", "weight")


def _meetings(t: DataFrame, last: DataFrame, asked: DataFrame) -> DataFrame:
    """Co-rating sums (a, v, n_common, sx, ...) over the targets that are neither a's nor v's last one.

    ``asked`` names the wanted a. Whoever shares two targets or more with a is among the v.
    """
    others = t.join(last.select("a", "last_t"), "a").where(F.col("t") != F.col("last_t"))
    mine = others.join(asked, "a", "left_semi").select("a", "t", F.col("stars").alias("rx"))
    theirs = others.select(F.col("a").alias("v"), "t", F.col("stars").alias("ry"))
    return _co_rating_sums(mine.join(theirs, "t"), ["a", "v"]).drop("weight")


def _with_last_ratings(near: DataFrame, t: DataFrame, last: DataFrame) -> DataFrame:
    """Complete the sums of ``near`` by the two entities' last targets, where both rated them."""
    mine = last.select("a", F.col("last_t").alias("a_last"), F.col("last_stars").alias("rx_1"))
    theirs = last.select(F.col("a").alias("v"), F.col("last_t").alias("v_last"), F.col("last_stars").alias("ry_2"))
    both = (near.join(mine, "a").join(theirs, "v")
            .join(t.select(F.col("a").alias("v"), F.col("t").alias("a_last"), F.col("stars").alias("ry_1")), ["v", "a_last"], "left")
            .join(t.select("a", F.col("t").alias("v_last"), F.col("stars").alias("rx_2")), ["a", "v_last"], "left"))
    first = F.col("ry_1").isNotNull()
    second = F.col("rx_2").isNotNull() & (F.col("a_last") != F.col("v_last"))

    def plus(name: str, term: Callable[[Column, Column], Column]) -> Column:
        return (F.col(name) + F.when(first, term(F.col("rx_1"), F.col("ry_1"))).otherwise(0.0)
                + F.when(second, term(F.col("rx_2"), F.col("ry_2"))).otherwise(0.0))

    sums = [plus("n_common", lambda x, y: F.lit(1.0)), plus("sx", lambda x, y: x), plus("sy", lambda x, y: y),
            plus("sxx", lambda x, y: x * x), plus("syy", lambda x, y: y * y), plus("sxy", lambda x, y: x * y)]
    return both.select(*[c for c in near.columns if c not in SUMS], pearson(*sums).alias("weight"))


def _weighted_neighbours(t: DataFrame, q: DataFrame, devs: DataFrame, raters: DataFrame) -> DataFrame:
    """Neighbours with a weight of their own, per query: (a, t, v, dev, weight).

    All others who rated the target have the default weight, since one common rating at most has no
    variance. Targets are ordered by how many rated them, and an entity's last one is its most popular:
    two entities that share two targets also meet at one that is the last of neither. So the many who
    share nothing but a popular target are never paired.
    """
    last = (t.join(raters.select("t", "n_raters"), "t").groupBy("a")
            .agg(F.max(F.struct("n_raters", "t", "stars")).alias("last"))
            .select("a", F.col("last.t").alias("last_t"), F.col("last.stars").alias("last_stars")))
    last = materialize(last, "last-ratings")
    met = materialize(_meetings(t, last, q.select("a").distinct()), "co-ratings")
    # From a query to its neighbours by the shorter way: whom a met, or who rated the target.
    sized = (q.join(met.groupBy("a").agg(F.count(F.lit(1)).alias("n_met")), "a")
             .join(raters.select("t", "n_raters"), "t"))
    by_met = sized.where("n_met <= n_raters").select("a", "t").join(met, "a").join(devs, ["v", "t"])
    by_target = sized.where("n_met > n_raters").select("a", "t").join(devs, "t").join(met, ["a", "v"])
    near = materialize(by_met.unionByName(by_target), "neighbours")
    return _with_last_ratings(near, t, last)


def pair_predictions(train: DataFrame, queries: DataFrame, active: str, target: str,
                     bounds: tuple[float, float] = (1.0, 5.0)) -> DataFrame:
    """Prediction per distinct query pair, as columns (a, t, prediction).

    ``active`` is the entity whose mean is the base (user for user-based
    filtering); neighbours are the other active entities that rated the
    target. Cold-start rules: unseen active entity -> target mean plus mean
    deviation; both unseen -> 0; then clamp to ``bounds``.
    """
    t = materialize(train.select(F.col(active).alias("a"), F.col(target).alias("t"), "stars"), "ratings")
    act = entity_stats(t, "a").withColumn("a_mean", F.col("star_sum") / F.col("n"))
    devs = (t.join(act.select("a", "star_sum", "n"), "a")
            .select(F.col("a").alias("v"), "t", "stars",
                    F.when(F.col("n") > 1, F.col("stars") - (F.col("star_sum") - F.col("stars")) / (F.col("n") - 1))
                    .otherwise(F.lit(0.0)).alias("dev")))
    tgt = materialize(devs.groupBy("t").agg(F.avg("stars").alias("t_mean"), F.sum("dev").alias("dev_sum"),
                                            F.count(F.lit(1)).alias("n_raters")), "targets")
    q = materialize(queries.where(F.col(active).isNotNull() & F.col(target).isNotNull())
                    .select(F.col(active).alias("a"), F.col(target).alias("t")).distinct(), "queries")
    w = F.col("weight")
    near = (_weighted_neighbours(t, q, devs.drop("stars"), tgt)
            .groupBy("a", "t").agg(F.sum(w * F.col("dev")).alias("near_num"), F.sum(F.abs(w)).alias("near_den"),
                                   F.sum("dev").alias("near_dev"), F.count(F.lit(1)).alias("n_near")))
    scored = (q.join(act.select("a", "a_mean"), "a", "left").join(tgt, "t", "left").join(near, ["a", "t"], "left")
              .na.fill(0, ["near_num", "near_den", "near_dev", "n_near"]))
    n_far = F.col("n_raters") - F.col("n_near")
    num = F.col("near_num") + F.when(n_far > 0, DEFAULT_WEIGHT * (F.col("dev_sum") - F.col("near_dev"))).otherwise(F.lit(0.0))
    den = F.col("near_den") + DEFAULT_WEIGHT * n_far
    warm_adjust = F.when(den > 0, num / den).otherwise(F.lit(0.0))
    raw = (F.when(F.col("a_mean").isNotNull(), F.col("a_mean") + warm_adjust)
           .when(F.col("t_mean").isNotNull(), F.col("t_mean") + F.col("dev_sum") / F.col("n_raters"))
           .otherwise(F.lit(0.0)))
    lo, hi = bounds
    return scored.select("a", "t", F.least(F.greatest(raw, F.lit(lo)), F.lit(hi))
                         .alias("prediction"))


def _per_query_row(queries: DataFrame, pairs: DataFrame, active: str, target: str) -> DataFrame:
    keyed = pairs.select(F.col("a").alias(active), F.col("t").alias(target), "prediction")
    return (queries.where(F.col(active).isNotNull() & F.col(target).isNotNull())
            .join(keyed, [active, target], "left")
            .select("user_id", "business_id", "prediction"))


def predict_user_based(train: DataFrame, queries: DataFrame,
                       bounds: tuple[float, float] = (1.0, 5.0)) -> DataFrame:
    """One prediction per query row by user-based filtering over all raters."""
    pairs = pair_predictions(train, queries, "user_id", "business_id", bounds)
    return _per_query_row(queries, pairs, "user_id", "business_id")


def predict_item_based(train: DataFrame, queries: DataFrame,
                       bounds: tuple[float, float] = (1.0, 5.0)) -> DataFrame:
    """The user-based rule with users and businesses swapped; user first in the output."""
    pairs = pair_predictions(train, queries, "business_id", "user_id", bounds)
    return _per_query_row(queries, pairs, "business_id", "user_id")


def fill_cold_start(scored: DataFrame, fallback: DataFrame) -> DataFrame:
    """Replace NaN or null ``score`` by the mean over distinct scored pairs.

    ``fallback`` is a one-row DataFrame with column ``fallback`` used when no
    pair is scored. Returns user_id, business_id, prediction, filled.
    """
    valid = F.col("score").isNotNull() & ~F.isnan("score")
    fill = (scored.where(valid).select("user_id", "business_id", "score").distinct()
            .agg(F.avg("score").alias("fill")).crossJoin(fallback)
            .select(F.coalesce("fill", "fallback").alias("fill")))
    return (scored.crossJoin(F.broadcast(fill))
            .select("user_id", "business_id",
                    F.when(valid, F.col("score")).otherwise(F.col("fill")).alias("prediction"),
                    (~valid).alias("filled")))


BIAS_DAMPING = 5.0


def rating_biases(train: DataFrame, damping: float = BIAS_DAMPING) -> tuple[DataFrame, DataFrame,
                                                                             DataFrame]:
    """Global mean, damped business offsets, then damped member offsets.

    Each offset is the sum of residuals over (count + damping), one
    map-side-combined aggregate per key; returns (mean, business, member).
    """
    mean = train.agg(F.avg("stars").alias("mu"))
    business = (train.crossJoin(F.broadcast(mean)).groupBy("business_id")
                .agg((F.sum(F.col("stars") - F.col("mu")) / (F.count(F.lit(1)) + damping))
                     .alias("b_item")))
    member = (train.crossJoin(F.broadcast(mean)).join(business, "business_id")
              .groupBy("user_id")
              .agg((F.sum(F.col("stars") - F.col("mu") - F.col("b_item"))
                    / (F.count(F.lit(1)) + damping)).alias("b_user")))
    return mean, business, member


RATINGS_PER_BLOCK = 1_000_000  # so that the tasks that share a fit grow with the ratings


def predict_als(train: DataFrame, queries: DataFrame, rank: int = 2, max_iter: int = 20,
                reg: float = 0.5, seed: int = 42, damping: float = BIAS_DAMPING) -> DataFrame:
    """Biased matrix factorisation fitted by alternating least squares.

    score = mean + business offset + member offset + u . v, where the rank-
    ``rank`` factors come from explicit-feedback ALS on what the offsets leave
    unexplained. Without the offsets, the regularised factors pull sparse
    members' scores toward 0 instead of toward the mean rating. Scores are not
    clamped; pairs with an id outside training get the fill value.
    """
    from pyspark.ml.recommendation import ALS

    users = encode_ids(train, queries, "user_id")
    items = encode_ids(train, queries, "business_id")
    mean, b_item, b_user = rating_biases(train, damping)
    user_codes = users.select("user_id", F.col("code").alias("u"))
    item_codes = items.select("business_id", F.col("code").alias("i"))
    residual = (train.crossJoin(F.broadcast(mean)).join(b_item, "business_id")
                .join(b_user, "user_id")
                .join(user_codes, "user_id").join(item_codes, "business_id")
                .select("u", "i", (F.col("stars") - F.col("mu") - F.col("b_item")
                                   - F.col("b_user")).alias("residual")))
    blocks = 10 + train.count() // RATINGS_PER_BLOCK
    als = ALS(numUserBlocks=blocks, numItemBlocks=blocks, rank=rank, maxIter=max_iter, regParam=reg, seed=seed, userCol="u", itemCol="i",
              ratingCol="residual", coldStartStrategy="nan", nonnegative=False)
    model = als.fit(residual)
    coded_pairs = (queries.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
                   .select("user_id", "business_id").distinct()
                   .join(user_codes, "user_id").join(item_codes, "business_id")
                   .select("u", "i"))
    scored = model.transform(coded_pairs)
    decoded = decode_ids(decode_ids(scored, users, "user_id", "u"), items, "business_id", "i")
    scores = (decoded
              .join(b_item, "business_id", "left").join(b_user, "user_id", "left")
              .crossJoin(F.broadcast(mean))
              .select("user_id", "business_id",
                      (F.col("prediction").cast("double") + F.col("mu") + F.col("b_item")
                       + F.col("b_user")).alias("score")))
    fallback = mean.select(F.col("mu").alias("fallback"))
    filled = fill_cold_start(scores, fallback).select("user_id", "business_id", "prediction")
    return (queries.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
            .join(filled, ["user_id", "business_id"], "left")
            .select("user_id", "business_id", "prediction"))


def prediction_error(predictions: DataFrame, queries: DataFrame, method: str) -> DataFrame:
    """One row: method, query rows, RMSE and MAE against the given stars.

    ``predictions`` has one row per distinct (user_id, business_id).
    """
    err = F.col("prediction") - F.col("stars")
    return (queries.join(predictions, ["user_id", "business_id"], "left")
            .agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"),
                 F.avg(F.abs(err)).alias("mae"))
            .select(F.lit(method).alias("method"), "n", "rmse", "mae"))


def cold_start_breakdown(raw_train: DataFrame, queries: DataFrame) -> DataFrame:
    """Query rows per (user_warm, business_warm) combination that occurs."""
    rated = raw_train.where(F.col("stars").isNotNull())
    users = rated.where(F.col("user_id").isNotNull()).select("user_id").distinct() \
        .withColumn("user_warm", F.lit(True))
    items = rated.where(F.col("business_id").isNotNull()).select("business_id").distinct() \
        .withColumn("business_warm", F.lit(True))
    return (queries.join(users, "user_id", "left").join(items, "business_id", "left")
            .select(F.coalesce("user_warm", F.lit(False)).alias("user_warm"),
                    F.coalesce("business_warm", F.lit(False)).alias("business_warm"))
            .groupBy("user_warm", "business_warm").agg(F.count(F.lit(1)).alias("n_queries")))
