"""Classify products into groups by title."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

HASH_BUCKETS = 2**16

# The whole model is held in memory and sent to every executor. This limit corresponds to 256 MB.
MAX_MODEL_PARAMETERS = 2**25


def fit_group_classifier(
    product: DataFrame, num_buckets: int = HASH_BUCKETS, smoothing: float = 0.1
) -> PipelineModel:
    """Train naive Bayes on the title tokens of products that have both a title and a group.

    Feature hashing limits the model to ``num_buckets`` parameters per group, regardless of vocabulary size. Raises
    ``ValueError`` before collecting any groups if the model would exceed ``MAX_MODEL_PARAMETERS``.
    """
    labelled = product.select("title", "product_group").dropna()
    group_count = labelled.select("product_group").distinct().count()
    if group_count * num_buckets > MAX_MODEL_PARAMETERS:
        raise ValueError(
            f"{group_count} product groups are too many for {num_buckets} buckets each."
        )
    label_indexer = StringIndexer(inputCol="product_group", outputCol="label").fit(
        labelled
    )
    stages = [
        RegexTokenizer(
            inputCol="title",
            outputCol="words",
            pattern=r"[\p{L}\p{M}\p{N}]+",
            gaps=False,
        ),
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=num_buckets, binary=True
        ),
        NaiveBayes(smoothing=smoothing, probabilityCol="", rawPredictionCol=""),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_group",
            labels=label_indexer.labelsArray[0],
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(labelled))


def classify_groups(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Add ``predicted_group`` to titled products in ``inference_df``; null only if ``train_df`` has no usable rows."""
    titled = inference_df.dropna(subset="title")
    if train_df.dropna(subset=["title", "product_group"]).isEmpty():
        return titled.withColumn("predicted_group", lit(None).cast("string"))
    return (
        fit_group_classifier(train_df)
        .transform(titled)
        .select(*inference_df.columns, "predicted_group")
    )
