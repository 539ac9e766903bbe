"""Predefined queries that return out-of-sample predictions.

Models are saved to ``model_dir``, which must not exist yet, or to a scratch path by default.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from carelane.forecasts.breach import predict_breach_probabilities
from carelane.forecasts.conversion import predict_conversion_probabilities
from carelane.forecasts.referrals import build_weekly_forecast
from carelane.session import new_scratch_path
from carelane.sources.tables import Tables


def predict_31_day_breach(
    spark: SparkSession,
    folder: str,
    train_before: datetime = datetime(2025, 1, 1),
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the probability of a 31-day breach for each recent radiotherapy referral."""
    model_dir = model_dir or new_scratch_path(spark, "breach-model")
    return predict_breach_probabilities(
        Tables.open(spark, folder), train_before, model_dir
    )


def predict_rt_conversion(
    spark: SparkSession,
    folder: str,
    train_before: datetime = datetime(2024, 10, 1),
    score_from: datetime = datetime(2025, 1, 1),
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the 90-day radiotherapy conversion probability for each recent oncology referral."""
    tables = Tables.open(spark, folder)
    model_dir = model_dir or new_scratch_path(spark, "conversion-model")
    return predict_conversion_probabilities(
        tables["oncology_intake"],
        tables["rt_referral"],
        train_before,
        score_from,
        model_dir,
    )


def forecast_weekly_referrals(
    spark: SparkSession,
    folder: str,
    first_monday: date = date(2025, 4, 21),
    weeks: int = 8,
) -> DataFrame:
    """Forecast weekly radiotherapy referrals by type from earlier weeks, alongside the actuals."""
    return build_weekly_forecast(
        Tables.open(spark, folder)["rt_referral"], first_monday, weeks
    )
