"""Models on the feed's logs: click prediction, CTR trend, recommendations.

All of them are distributed Spark plans: features are DataFrame
aggregations and windows, training uses Spark MLlib estimators, and scoring
is a join or a model transform. Histories used as features only look at
days before the example's day, so training sees no label leakage.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import CLICK_EVENT, EXPOSURE_EVENTS, day_of, strip_control
from feedlens.operators.joins import split_hot_join
from feedlens.operators.report import arm_metrics, report_events

# Pseudo-count of the smoothed prior click rates.
PRIOR_WEIGHT = 20.0


# ---------------------------------------------------------------- click prediction


def exposure_examples(raw: DataFrame) -> DataFrame:
    """One example per (day, device, item) exposed, labelled 1 if clicked that day.

    Also carries the example's exposure count and best (smallest) position.
    """
    name = F.col("event_infos")["_name_"]
    rows = raw.select(
        day_of(F.col("stat_date")).alias("day"),
        F.col("platform")["_umid_"].alias("umid"),
        strip_control(F.col("event_values")["content_id"]).alias("content_id"),
        name.isin(*EXPOSURE_EVENTS).alias("is_exp"),
        (name == CLICK_EVENT).alias("is_click"),
        F.col("event_values")["position"].try_cast("int").alias("position"),
    ).where(
        (F.col("is_exp") | F.col("is_click")) & F.col("umid").isNotNull() & F.col("content_id").isNotNull()
    )
    g = rows.groupBy("day", "umid", "content_id").agg(
        F.count_if("is_exp").alias("n_exp"),
        F.count_if("is_click").alias("n_click"),
        F.min(F.when(F.col("is_exp"), F.col("position"))).alias("position"),
    )
    return g.where(F.col("n_exp") > 0).select(
        "day", "umid", "content_id", "n_exp", "position",
        (F.col("n_click") > 0).cast("double").alias("label"),
    )


def _prior(examples: DataFrame, key: str, prefix: str) -> DataFrame:
    """Exposed examples and clicks of ``key`` on all days before each day it occurs."""
    daily = examples.groupBy(key, "day").agg(F.count(F.lit(1)).alias("e"), F.sum("label").alias("c"))
    before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(
        key, "day",
        F.coalesce(F.sum("e").over(before), F.lit(0)).alias(f"{prefix}_exp"),
        F.coalesce(F.sum("c").over(before), F.lit(0.0)).alias(f"{prefix}_clk"),
    )


def _logit_rate(clicks: Column, exposures: Column, base: Column) -> Column:
    p = (clicks + base * PRIOR_WEIGHT) / (exposures + PRIOR_WEIGHT)
    return F.log(p / (1 - p))


def click_features(examples: DataFrame) -> DataFrame:
    """Examples with prior device, item and pair click rates and position features."""
    dev = _prior(examples, "umid", "dev")
    item = _prior(examples, "content_id", "item")
    # Global rate of earlier days, as the base the smoothed rates shrink to.
    per_day = examples.groupBy("day").agg(F.count(F.lit(1)).alias("e"), F.sum("label").alias("c"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    base = per_day.select(
        "day",
        F.coalesce(
            (F.sum("c").over(before) + 1) / (F.sum("e").over(before) + 4), F.lit(0.25)
        ).alias("base"),
    )
    # A hot device or item has many examples on one day; split those keys out of the shuffle.
    j = split_hot_join(examples, dev, ["umid", "day"], "left")
    j = split_hot_join(j, item, ["content_id", "day"], "left").join(base, "day", "left")
    # A missing or negative position is unknown.
    pos = F.coalesce(F.when(F.col("position") >= 0, F.col("position").cast("double")), F.lit(30.0))
    return j.select(
        "day", "umid", "content_id", "label",
        _logit_rate(F.col("dev_clk"), F.col("dev_exp"), F.col("base")).alias("dev_rate"),
        _logit_rate(F.col("item_clk"), F.col("item_exp"), F.col("base")).alias("item_rate"),
        F.log1p(F.col("dev_exp").cast("double")).alias("dev_volume"),
        F.log1p(F.col("item_exp").cast("double")).alias("item_volume"),
        F.log1p(pos).alias("log_position"),
        pos.alias("position"),
        F.log1p(F.col("n_exp").cast("double")).alias("log_exposures"),
    )


FEATURES = ["dev_rate", "item_rate", "dev_volume", "item_volume", "log_position", "position", "log_exposures"]


def click_prediction(raw: DataFrame, train_days: list[str], score_day: str) -> DataFrame:
    """Probability that an exposed device clicks the item, for each example of ``score_day``.

    A logistic regression (Spark MLlib) over prior click rates of the device
    and the item, their volumes and the exposure position, trained on the
    examples of ``train_days``.
    """
    days = [*train_days, score_day]
    cond = F.lit(False)
    for d in days:
        cond = cond | F.col("stat_date").startswith(d)
    feats = click_features(exposure_examples(raw.where(cond)).checkpoint())
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ]).fit(feats.where(F.col("day").isin(*train_days)))
    # The fitted model holds its session, which does not travel to the executors; its coefficients do.
    fitted = model.stages[-1]
    z = F.lit(float(fitted.intercept))
    for name, weight in zip(FEATURES, fitted.coefficients, strict=True):
        z = z + F.col(name) * float(weight)
    scored = feats.where(F.col("day") == score_day)
    return scored.select("umid", "content_id", (1 / (1 + F.exp(-z))).alias("p_click"))


# ---------------------------------------------------------------- CTR trend


def arm_ctr_trend(raw: DataFrame, arms: DataFrame) -> DataFrame:
    """Next-day CTR forecast per configured arm from its daily history (one scan).

    Daily CTR is clicks over exposures (rows with a device), per arrival day;
    the forecast is the least-squares linear trend over the observed days,
    evaluated one day after the last, clamped to [0, 1]. Days are numbered by
    calendar, so gaps are respected.
    """
    ev = report_events(raw).withColumn("day", day_of(F.col("stat_date")))
    m = arm_metrics(ev, ["day"]).where(~F.col("total")).join(
        arms.select("arm"), "arm", "left_semi"
    )
    daily = m.where(F.col("pv") > 0).select(
        "arm", "day",
        (F.col("uv") / F.col("pv")).alias("ctr"),
        F.unix_date(F.to_date("day", "yyyyMMdd")).cast("double").alias("x"),
    )
    fit = daily.groupBy("arm").agg(
        F.count(F.lit(1)).alias("days"),
        F.max("day").alias("last_day"),
        F.max("x").alias("x_last"),
        F.avg("ctr").alias("mean_ctr"),
        F.max_by("ctr", "x").alias("last_ctr"),
        F.avg("x").alias("mx"),
        F.avg(F.col("x") * F.col("x")).alias("mxx"),
        F.avg(F.col("x") * F.col("ctr")).alias("mxy"),
    )
    var = F.col("mxx") - F.col("mx") * F.col("mx")
    slope = F.when(var > 0, (F.col("mxy") - F.col("mx") * F.col("mean_ctr")) / var).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope)
    forecast = F.col("mean_ctr") + F.col("slope") * (F.col("x_last") + 1 - F.col("mx"))
    out = arms.select("arm", "seq").join(fit, "arm", "left")
    return out.orderBy("seq").select(
        "arm", "days", "last_day",
        F.date_format(F.date_add(F.to_date("last_day", "yyyyMMdd"), 1), "yyyyMMdd").alias("next_day"),
        "last_ctr", "mean_ctr", "slope",
        F.least(F.greatest(forecast, F.lit(0.0)), F.lit(1.0)).alias("forecast_ctr"),
    )


# ---------------------------------------------------------------- recommendations


def with_row_index(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based global row number in ``order``, computed without a single-task window.

    The rows are range-partitioned and sorted by Spark; each row's number is
    its position inside its partition plus the number of rows in the
    partitions before it (a tiny per-partition count). The sorted input is
    checkpointed first so both passes see the same partitioning.
    """
    sorted_rows = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    ).checkpoint()
    sizes = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the window orders a few hundred rows at most.
    offsets = sizes.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset")
    )
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return sorted_rows.join(offsets, "_pid").select(
        *df.columns, (F.col("_offset") + within + 1).alias(name)
    )


def training_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings summed per device and item over events and days."""
    return ratings.groupBy("imei", "item_id").agg(F.sum("rating").alias("rating"))


def popularity(train: DataFrame) -> DataFrame:
    """Items ranked by their total training rating (ties by id), rank 1 first."""
    pop = train.groupBy("item_id").agg(F.sum("rating").alias("pop"))
    return with_row_index(pop, [F.col("pop").desc(), F.col("item_id")], "rank")


def _top_candidates(candidates: DataFrame, weight: float, k: int) -> DataFrame:
    """Per device, its ``k`` best candidates by popularity plus ``weight`` times the factor score, best first."""
    # Popularity scaled to [0, 1] plus the weighted factor score; alone, popularity goes by its rank.
    score = F.col("pop") / F.col("max_pop") + F.lit(weight) * F.col("fit") if weight > 0 else -F.col("rank").cast("double")
    w = Window.partitionBy("imei").orderBy(F.col("score").desc(), "item_id")
    top = candidates.select("imei", "item_id", score.alias("score")).withColumn("r", F.row_number().over(w)).where(F.col("r") <= k)
    return top.groupBy("imei").agg(F.array_sort(F.collect_list(F.struct("r", "item_id"))).alias("ranked")).select(
        "imei", F.transform("ranked", lambda s: s["item_id"]).alias("items")
    )


def popular_unrated(train: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most rated items each device has not rated (the popularity baseline)."""
    return blended_recommendations(train, users, None, 0.0, k)


def fit_factors(train: DataFrame, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Device and item factors from implicit-feedback ALS (Spark MLlib) on summed ratings.

    Returns ``(imei, uf)`` and ``(item_id, if)`` factor tables.
    """
    # ALS needs int ids: number the distinct ids in text order, distributed.
    ids_u = with_row_index(train.select("imei").distinct(), [F.col("imei")], "u").withColumn("u", F.col("u").cast("int"))
    ids_i = with_row_index(train.select("item_id").distinct(), [F.col("item_id")], "i").withColumn(
        "i", F.col("i").cast("int")
    )
    data = train.join(ids_u, "imei").join(ids_i, "item_id").select("u", "i", F.log1p("rating").alias("r"))
    als = ALS(
        userCol="u", itemCol="i", ratingCol="r", implicitPrefs=True, rank=16, maxIter=10,
        regParam=0.1, alpha=10.0, coldStartStrategy="drop", seed=seed, nonnegative=True,
    ).fit(data)
    uf = als.userFactors.join(ids_u, als.userFactors["id"] == ids_u["u"]).select("imei", F.col("features").alias("uf"))
    itf = als.itemFactors.join(ids_i, als.itemFactors["id"] == ids_i["i"]).select("item_id", F.col("features").alias("if"))
    return uf, itf


def unrated_candidates(train: DataFrame, users: DataFrame, factors: tuple[DataFrame, DataFrame] | None, k: int = 10) -> DataFrame:
    """``(imei, item_id, rank, pop, max_pop, fit)``: popular items each device has not rated, with their factor score.

    Candidates are each device's ``k + r`` most popular items (``r`` = items
    it rated), reached by an equi-join on rank rather than by scoring every
    item for every device.
    """
    rated = train.groupBy("imei").agg(F.count(F.lit(1)).alias("n_rated"))
    need = users.select("imei").distinct().join(rated, "imei", "left").select(
        "imei", F.explode(F.sequence(F.lit(1), F.coalesce("n_rated", F.lit(0)) + k)).alias("rank")
    )
    pop = popularity(train)
    # Every device needs ranks 1..k: those rank keys are hot by construction.
    cands = split_hot_join(need, pop, ["rank"], "inner")
    cands = cands.withColumn("max_pop", F.max("pop").over(Window.partitionBy("imei")))
    cands = cands.join(train.select("imei", "item_id"), ["imei", "item_id"], "left_anti")
    fit = F.lit(0.0)
    if factors is not None:
        uf, itf = factors
        cands = cands.join(uf, "imei", "left").join(itf, "item_id", "left")
        dot = F.aggregate(F.zip_with("uf", "if", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
        fit = F.coalesce(dot, F.lit(0.0))
    return cands.select("imei", "item_id", "rank", "pop", "max_pop", fit.alias("fit"))


def blended_recommendations(
    train: DataFrame, users: DataFrame, factors: tuple[DataFrame, DataFrame] | None, weight: float, k: int = 10
) -> DataFrame:
    """Per device, ``k`` unseen items by popularity plus ``weight`` times the factor score.

    They are chosen among :func:`unrated_candidates`: exact for the popularity
    order, which is the whole score at weight 0; the factor term only re-ranks
    within them.
    """
    if factors is None or weight <= 0:
        factors, weight = None, 0.0
    return _top_candidates(unrated_candidates(train, users, factors, k), weight, k)


def hit_rate(recs: DataFrame, test_pairs: DataFrame) -> DataFrame:
    """Share of devices with at least one test item among their recommendations (one row)."""
    hits = recs.select("imei", F.explode("items").alias("item_id")).join(
        test_pairs, ["imei", "item_id"], "left_semi"
    ).select("imei").distinct().withColumn("hit", F.lit(1.0))
    return recs.select("imei").join(hits, "imei", "left").agg(
        F.avg(F.coalesce("hit", F.lit(0.0))).alias("hit_rate")
    )


# Blend weights tried on the held-out day; 0 is pure popularity.
BLEND_WEIGHTS = (0.0, 0.05, 0.25, 1.0)


def rating_recommendations(
    daily_ratings: DataFrame, users: DataFrame, k: int = 10, weights: tuple[float, ...] = BLEND_WEIGHTS
) -> DataFrame:
    """Ten unseen items per device from ALS factors blended with item popularity.

    ``daily_ratings`` holds ``(imei, item_id, rating, stat_date)`` of the
    training days. The blend weight is chosen on the last training day held
    out (trained on the days before it, scored by hit rate, ties to the
    smaller weight), then the factors are refitted on all days.
    """
    # Staged once: the validation below reads the ratings several times.
    daily_ratings = daily_ratings.checkpoint()
    last = daily_ratings.agg(F.max("stat_date")).first()[0]
    fit_part = training_ratings(daily_ratings.where(F.col("stat_date") < last))
    held = daily_ratings.where(F.col("stat_date") == last).select("imei", "item_id").distinct().join(
        fit_part.select("imei", "item_id"), ["imei", "item_id"], "left_anti"
    )
    val_users = held.select("imei").distinct().join(fit_part.select("imei").distinct(), "imei", "left_semi")
    best_w, best_hit = 0.0, -1.0
    val_factors = fit_factors(fit_part) if any(w > 0 for w in weights) else None
    # The weights only change the order of the candidates, which are found once.
    candidates = unrated_candidates(fit_part, val_users, val_factors, k).checkpoint()
    for w in weights:
        h = hit_rate(_top_candidates(candidates, w, k), held).first()[0] or 0.0
        if h > best_hit + 1e-12:
            best_w, best_hit = w, h
    train = training_ratings(daily_ratings)
    factors = fit_factors(train) if best_w > 0 else None
    return blended_recommendations(train, users, factors, best_w, k)
