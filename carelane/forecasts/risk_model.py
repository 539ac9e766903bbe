"""Logistic regression on categorical features, trained on pre-aggregated counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from carelane.operators.reshape import union_by_name
from carelane.session import materialize

# Precision of the Gaussian prior on each coefficient; shrinks rare categories to the base rate.
_PRIOR_PRECISION = 2.0
_HASH_BUCKETS = 1 << 14


def train(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, model_dir: str
) -> None:
    """Fit a model for the boolean ``label_col`` and save it to ``model_dir``, which must not exist.

    Rows with identical features and label are aggregated into weights, so each optimiser iteration
    reads only the counts. One pseudo-observation per class keeps the fit defined for any input.
    """
    labelled_df = df.selectExpr(*feature_cols, f"double({label_col}) as label")
    pseudo_observations = df.sparkSession.sql("values (0d), (1d)").toDF("label")
    metrics = Observation()
    counts = (
        union_by_name([labelled_df, pseudo_observations])
        .groupBy(*feature_cols, "label")
        .count()
    )
    sorted_counts = counts.sortWithinPartitions(*feature_cols, "label")
    training_df = materialize(
        sorted_counts.observe(metrics, F.expr("sum(count) as examples")), "training"
    )
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=_HASH_BUCKETS
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=_PRIOR_PRECISION / metrics.get["examples"],
        standardization=False,
        tol=1e-5,
    )
    Pipeline(stages=[hasher, regression]).fit(training_df).save(model_dir)


def score(df: DataFrame, model_dir: str, output_col: str) -> DataFrame:
    """Add a saved model's predicted probability as ``output_col``, rounded to six decimals."""
    probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    return (
        PipelineModel.load(model_dir)
        .transform(df)
        .select(*df.columns, probability.alias(output_col))
    )
