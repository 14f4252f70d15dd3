"""Shared training utilities: holdout-day helpers and a classifier that handles missing classes."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

from clicktide.functions.time import DAY, period_index

# Weight of the all-zero pseudo-example added for each class to smooth the fit.
SMOOTHING_WEIGHT = 0.01


def with_day(events: DataFrame) -> DataFrame:
    """Add ``day``, the UTC day index of ``ts``."""
    return events.withColumn("day", period_index("ts", DAY))


def list_active_days(df: DataFrame) -> list[int]:
    """Return the distinct days in ascending order. Models use the last one as the holdout day."""
    return sorted(row.day for row in df.select("day").distinct().collect())


def get_last_day(df: DataFrame) -> int:
    return df.agg(F.max("day")).first()[0] or 0


def fit_classifier(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression to the boolean ``label_col``.

    Pseudo-examples keep the model well defined when the training data is empty or has one class.
    """
    weighted_examples = examples.select(
        *feature_cols, col(label_col).cast("double"), lit(1.0).alias("weight")
    )
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).select(
        *(lit(0.0) for _ in feature_cols),
        col("id").cast("double"),
        lit(SMOOTHING_WEIGHT)
    )
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        LogisticRegression(
            labelCol=label_col, weightCol="weight", regParam=0.01, tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(weighted_examples.union(pseudo_examples))


def with_score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``score``, the positive-class probability, computed as a native column expression."""
    assembler, regression = model.stages
    feature_weights = zip(
        assembler.getInputCols(), regression.coefficients.toArray().tolist()
    )
    margin = sum(
        (col(name) * weight for name, weight in feature_weights),
        lit(regression.intercept),
    )
    return df.withColumn("score", 1 / (1 + exp(-margin)))
