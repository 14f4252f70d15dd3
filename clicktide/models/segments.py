"""Visitor segmentation by each user's share of favourite, cart and purchase events."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit

from clicktide.functions.predicates import has_behavior, all_not_null
from clicktide.storage import cached, materialize

INTENTS = ("fav", "cart", "buy")
SHARES = [f"{name}_share" for name in INTENTS]


def compute_behavior_shares(behavior: DataFrame) -> DataFrame:
    events = behavior.filter(
        all_not_null("user_id") & col("behavior").isin("pv", *INTENTS)
    )
    shares = (count_if(has_behavior(name)) / count("*") for name in INTENTS)
    return events.groupBy("user_id").agg(*shares).toDF("user_id", *SHARES)


def segment_visitors(
    behavior: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Assign each user a ``segment`` using the lowest-cost model from ``num_runs`` k-means runs.

    Many users have identical shares, so the model is fitted to distinct points weighted by count.
    """
    users = materialize(compute_behavior_shares(behavior), "shares")
    if users.isEmpty():
        return users.withColumn("segment", lit(0))
    features = array_to_vector(array(*SHARES)).alias("features")
    with cached(users.groupBy(*SHARES).count().select(features, "count")) as points:
        models = [
            KMeans(k=num_segments, seed=seed, maxIter=100, weightCol="count").fit(
                points
            )
            for seed in range(num_runs)
        ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    predictions = best_model.transform(users.select("*", features))
    return predictions.select(*users.columns, col("prediction").alias("segment"))
