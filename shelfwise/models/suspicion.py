"""Score customers on anomalous review behavior that is typical of rating manipulation."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    date_diff,
    exp,
    greatest,
    lit,
    log,
    log1p,
    struct,
    try_divide,
    var_pop,
    when,
)

from shelfwise.functions.measures import is_identified_customer, rating_totals
from shelfwise.operators.affinity import edition_groups
from shelfwise.operators.skew import splittable
from shelfwise.schemas import MAX_RATING, MIN_RATING
from shelfwise.scratch import materialize, save
from shelfwise.sources.catalog import Catalog

SIGNALS = ("against_peers", "extreme_ratings", "moves_in_crowds", "many_in_a_day")
_BEHAVIOR_FEATURES = ("lean", "five_stars", "votes", "helpful")

# Minimum deviation from the mean of the product's other ratings for a review to count as against_peers.
RATING_DEVIATION_THRESHOLD = 2

# A burst needs at least two other reviews with the same rating and date, well above the product's daily average.
BURST_FACTOR = 3
MIN_DAYS_LISTED = 30


def score_reviewers(catalog: Catalog) -> DataFrame:
    """Return a ``suspicion_score`` and its ``main_signal`` for each customer who reviewed a known product.

    Four signals are counted per customer: ratings far from the product's peer mean, one- or five-star ratings,
    reviews posted in a burst, and pairs of same-day reviews. Each signal's baseline rate is estimated from all
    customers. A signal's column holds the Poisson log-likelihood ratio for the customer's rate exceeding the
    baseline, and the score is their sum. A high score warrants investigation but does not prove manipulation.
    """
    strongest = greatest(
        *(
            struct(col(name).alias("evidence"), lit(name).alias("signal"))
            for name in SIGNALS
        )
    )
    return _with_evidence(_count_signals(catalog)).select(
        "customer_id",
        "review_count",
        sum(map(col, SIGNALS)).alias("suspicion_score"),
        when(strongest.evidence > 0, strongest.signal).alias("main_signal"),
        *SIGNALS,
    )


def predict_manipulation(catalog: Catalog, verdicts: DataFrame) -> DataFrame:
    """Predict the ``probability`` that moderators would flag each customer in ``score_reviewers`` for manipulation.

    Fits a logistic regression to all non-null ``verdicts`` (``customer_id``, ``is_manipulator``). Features are the four
    signals, review count, rating bias relative to peers, five-star ratio and helpful vote ratio. The probability is
    null unless the training labels include both classes.
    """
    scores = _with_evidence(_count_signals(catalog))
    # Additive smoothing shrinks the ratios of customers with few reviews or votes towards a neutral prior.
    rating_bias = coalesce("lean", lit(0.0)) / (col("review_count") + 2)
    five_star_ratio = (col("five_stars") + 1) / (col("review_count") + 3)
    helpfulness = coalesce((col("helpful") + 3) / (col("votes") + 5), lit(0.6))
    bias_features = [greatest(bias, lit(0.0)) for bias in (rating_bias, -rating_bias)]
    features = [
        *map(log1p, ("review_count", *SIGNALS)),
        *bias_features,
        five_star_ratio,
        helpfulness,
    ]
    labels = verdicts.select(
        "customer_id", col("is_manipulator").cast("double").alias("label")
    ).dropna()
    labelled = scores.join(labels, "customer_id").select(
        array_to_vector(array(*features)).alias("features"), "label"
    )
    training_data = save(labelled, spread=var_pop("label"))
    if not training_data.measures["spread"]:
        return scores.select(
            "customer_id", lit(None).cast("double").alias("probability")
        )
    model = LogisticRegression(regParam=0.01, maxIter=30).fit(training_data.rows)
    logit = model.intercept + sum(
        float(weight) * value
        for weight, value in zip(model.coefficients.toArray(), features)
    )
    return scores.select("customer_id", (1 / (1 + exp(-logit))).alias("probability"))


def _with_evidence(counts: DataFrame) -> DataFrame:
    """Replace each signal count with the log-likelihood ratio for the customer's rate exceeding the baseline."""
    review_count = col("review_count")
    exposures = dict.fromkeys(SIGNALS, review_count) | {
        "many_in_a_day": _pair_count(review_count)
    }
    # Weight customers equally so that one high-volume account cannot dominate the baseline rate.
    saved_counts = save(
        counts, **{name: avg(try_divide(name, exposures[name])) for name in SIGNALS}
    )
    return saved_counts.rows.withColumns(
        {
            name: _excess_log_likelihood_ratio(
                col(name), exposures[name] * (saved_counts.measures[name] or 0.0)
            )
            for name in SIGNALS
        }
    )


def _pair_count(count: Column) -> Column:
    return count * (count - 1.0) / 2


def _excess_log_likelihood_ratio(observed: Column, expected: Column) -> Column:
    return when(
        observed > expected, observed * log(observed / expected) - (observed - expected)
    ).otherwise(0.0)


def _count_signals(catalog: Catalog) -> DataFrame:
    """Aggregate ``review_count``, signal counts and ``_BEHAVIOR_FEATURES`` totals per customer."""
    rating = col("rating")
    burst_key = ["product_id", "review_date", "rating"]
    # Deduplicate reviews that were loaded twice or are shared across editions of the same work.
    known_reviews = catalog.review.filter(is_identified_customer()).join(
        catalog.product, "product_id", "left_semi"
    )
    has_valid_votes = col("helpful").between(0, col("votes"))
    vote_aggs = (
        F.max(when(has_valid_votes, col(name))).alias(name)
        for name in ("votes", "helpful")
    )
    deduplicated = materialize(
        splittable(known_reviews).groupBy("customer_id", *burst_key).agg(*vote_aggs)
    )
    duplicate_editions = edition_groups(deduplicated).filter(
        col("product_id") != col("edition_id")
    )
    reviews = splittable(
        deduplicated.join(duplicate_editions, "product_id", "left_anti")
    )

    days_listed = (date_diff(F.max("review_date"), F.min("review_date")) + 1).alias(
        "days_listed"
    )
    product_stats = reviews.groupBy("product_id").agg(*rating_totals(), days_listed)
    burst_candidates = (
        reviews.groupBy(*burst_key)
        .agg((F.count("*") - 1).alias("company"))
        .filter(col("company") > 1)
    )
    peer_mean = try_divide(col("rating_sum") - rating, col("rated_count") - 1)
    avg_daily_reviews = col("review_count") / greatest(
        "days_listed", lit(MIN_DAYS_LISTED)
    )
    daily_counts = (
        reviews.join(splittable(product_stats), "product_id")
        .join(splittable(burst_candidates), burst_key, "left")
        .groupBy("customer_id", "review_date")
        .agg(
            F.count("*").alias("review_count"),
            count_if(F.abs(rating - peer_mean) >= RATING_DEVIATION_THRESHOLD).alias(
                "against_peers"
            ),
            count_if(rating.isin(MIN_RATING, MAX_RATING)).alias("extreme_ratings"),
            count_if(col("company") > BURST_FACTOR * avg_daily_reviews).alias(
                "moves_in_crowds"
            ),
            _pair_count(F.count("*")).alias("many_in_a_day"),
            F.sum(rating - peer_mean).alias("lean"),
            count_if(rating == MAX_RATING).alias("five_stars"),
            *(F.sum(name).alias(name) for name in ("votes", "helpful")),
        )
    )
    totals = (
        F.sum(name).alias(name)
        for name in ("review_count", *SIGNALS, *_BEHAVIOR_FEATURES)
    )
    return daily_counts.groupBy("customer_id").agg(*totals)
