"""Additive models that predict review rating and helpfulness as a global mean plus one effect per factor."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, least, lit

from shelfwise.functions.measures import helpful_ratio
from shelfwise.schemas import MAX_RATING, MIN_RATING
from shelfwise.scratch import materialize

# Regularization per factor: the review count at which a level's deviation from the mean is shrunk by half.
# The values were tuned on the last year of the training reviews.
RATING_SHRINKAGE = {"product_id": 4.0, "customer_id": 4.0}
HELPFULNESS_SHRINKAGE = {"rating": 1.0, "customer_id": 3.0}


@dataclass(frozen=True)
class AdditiveModel:
    """Additive model that stores effects as DataFrames, one row per factor level, to scale with the customer base."""

    mean: float
    effects: Mapping[str, DataFrame]
    lowest: float
    highest: float

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. Null or unseen factor levels contribute no effect."""
        estimate = lit(self.mean) + col("_effects")
        clipped = least(greatest(estimate, lit(self.lowest)), lit(self.highest))
        return _join_effects(df, self.effects).select(
            *df.columns, clipped.alias(output_col)
        )


def fit_additive(
    df: DataFrame,
    target: str,
    shrinkage: Mapping[str, float],
    bounds: tuple[float, float],
    iterations: int,
) -> AdditiveModel:
    """Fit ridge regression by backfitting: set each factor in turn to the shrunken mean of its partial residuals."""
    mean = df.agg(coalesce(avg(target), lit(sum(bounds) / 2))).first()[0]
    effects: dict[str, DataFrame] = {}
    for _ in range(iterations):
        for factor, prior_weight in shrinkage.items():
            other_effects = {
                name: table for name, table in effects.items() if name != factor
            }
            effect = F.sum(col(target) - mean - col("_effects")) / (
                count("*") + prior_weight
            )
            effects[factor] = materialize(
                _join_effects(df, other_effects)
                .groupBy(factor)
                .agg(effect.alias("effect"))
            )
    return AdditiveModel(mean, effects, *bounds)


def fit_ratings(review: DataFrame, iterations: int = 2) -> AdditiveModel:
    """Fit a rating model with product and customer bias terms."""
    return fit_additive(
        review.dropna(subset="rating"),
        "rating",
        RATING_SHRINKAGE,
        (MIN_RATING, MAX_RATING),
        iterations,
    )


def fit_helpfulness(review: DataFrame, iterations: int = 1) -> AdditiveModel:
    """Fit a model of the helpful vote ratio with rating and customer effects."""
    return fit_additive(
        filter_voted_reviews(review),
        "helpful_ratio",
        HELPFULNESS_SHRINKAGE,
        (0.0, 1.0),
        iterations,
    )


def filter_voted_reviews(review: DataFrame) -> DataFrame:
    """Keep reviews with at least one vote and a valid helpful count, and add ``helpful_ratio``."""
    has_valid_votes = (col("votes") > 0) & col("helpful").between(0, col("votes"))
    return review.filter(has_valid_votes).withColumn("helpful_ratio", helpful_ratio())


def _join_effects(df: DataFrame, effects: Mapping[str, DataFrame]) -> DataFrame:
    df = df.withColumn("_effects", lit(0.0))
    for factor, table in effects.items():
        total = col("_effects") + coalesce("effect", lit(0.0))
        df = df.join(table, factor, "left").withColumn("_effects", total).drop("effect")
    return df
