"""Predict the probability that an oncology referral leads to radiotherapy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane.forecasts import risk_model
from carelane.functions.text import strip
from carelane.functions.times import add_days, timestamp_ntz_literal
from carelane.operators.hot_keys import KeyColumn, find_hot_keys
from carelane.operators.timeline import asof_join
from carelane.plans import oncology

FEATURES = ("speciality", "discipline")
CONVERSION_DAYS = 90


def build_patient_features(intake: DataFrame) -> DataFrame:
    """Build normalised speciality and discipline features for patients with an ID and referral date."""
    patients = oncology.referrals(intake).dropna(subset=["r_number", "date_referred"])
    return patients.select(
        "r_number",
        "date_referred",
        F.lower(strip("speciality_referred")).alias("speciality"),
        F.lower(strip("clinic_type")).substr(1, 3).alias("discipline"),
    ).fillna("", list(FEATURES))


def predict_conversion_probabilities(
    intake: DataFrame,
    rt_referrals: DataFrame,
    train_before: datetime,
    score_from: datetime,
    model_dir: str,
) -> DataFrame:
    """Train on referrals before ``train_before`` and score those from ``score_from`` onwards."""
    patients = build_patient_features(intake)
    referral_date = F.col("date_referred")
    with_next_rt_referral = asof_join(
        patients.filter(referral_date < timestamp_ntz_literal(train_before)),
        rt_referrals,
        key="r_number",
        left_time="date_referred",
        right_time="rt_referral_date",
        direction="forward",
        payload=["rt_referral_date"],
        hot=find_hot_keys(KeyColumn(rt_referrals, "r_number")),
    )
    in_window = F.col("rt_referral_date") <= add_days(referral_date, CONVERSION_DAYS)
    training_df = with_next_rt_referral.withColumn(
        "converted", F.isnotnull("rt_referral_date") & in_window
    )
    risk_model.train(training_df, FEATURES, "converted", model_dir)
    scoring_df = patients.filter(referral_date >= timestamp_ntz_literal(score_from))
    return risk_model.score(scoring_df, model_dir, "rt_probability").drop(*FEATURES)
