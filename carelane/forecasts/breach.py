"""Predict the probability that a new radiotherapy referral breaches the 31-day standard."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane.forecasts import risk_model
from carelane.functions.rules import bucketize
from carelane.functions.times import elapsed_days, timestamp_ntz_literal
from carelane.operators.hot_keys import KeyColumn, find_hot_keys
from carelane.operators.timeline import running_aggregate_join
from carelane.plans.rt_episodes import Link, build_linked_episodes
from carelane.plans.rt_events import EPISODE_KEY
from carelane.sources.tables import Tables
from carelane.standards import RT_REFERRAL_STANDARD_DAYS

FEATURES = ("kind", "has_nhs_number", "has_diagnosis", "last_referred")

# Time from a referral until its outcome is known.
_FOLLOW_UP_PERIOD = timedelta(RT_REFERRAL_STANDARD_DAYS + 1)


def build_referral_features(staging_df: DataFrame) -> DataFrame:
    """Build features as of the referral date for each referral with a non-null episode key."""
    valid_df = staging_df.dropna(subset=EPISODE_KEY)
    referrals = valid_df.groupBy(*EPISODE_KEY).agg(
        F.expr("min(activity_name) as kind"),
        F.expr("count(nhs_number) > 0 as has_nhs_number"),
        F.expr("count(diagnosis_icd10) > 0 as has_diagnosis"),
    )
    with_previous_referral = running_aggregate_join(
        referrals,
        valid_df,
        key="r_number",
        left_time="rt_referral_date - interval 1 microsecond",
        right_time="rt_referral_date",
        direction="backward",
        extreme=F.max,
        value="rt_referral_date",
        name="previous_referral",
        hot=find_hot_keys(KeyColumn(staging_df, "r_number")),
    )
    gap_days = elapsed_days("previous_referral", "rt_referral_date")
    recency = bucketize(
        gap_days, {"this month": 30, "this quarter": 90}, "long ago or never"
    )
    return with_previous_referral.withColumn("last_referred", recency)


def predict_breach_probabilities(
    tables: Tables, train_before: datetime, model_dir: str
) -> DataFrame:
    """Train on referrals before ``train_before`` and score later referrals.

    Scoring starts once every training outcome is known, which avoids label leakage.
    """
    features = build_referral_features(tables["rt_referral"])
    wait_days = elapsed_days("rt_referral_date", "first_completed_treat_date")
    labels = build_linked_episodes(tables, Link.TREATMENT).select(
        *EPISODE_KEY,
        (wait_days.isNull() | (wait_days > RT_REFERRAL_STANDARD_DAYS)).alias(
            "breached"
        ),
    )
    referral_date = F.col("rt_referral_date")
    training_df = features.join(labels, EPISODE_KEY).filter(
        referral_date < timestamp_ntz_literal(train_before)
    )
    risk_model.train(training_df, FEATURES, "breached", model_dir)
    scoring_df = features.filter(
        referral_date >= timestamp_ntz_literal(train_before + _FOLLOW_UP_PERIOD)
    )
    predictions = risk_model.score(scoring_df, model_dir, "breach_probability")
    return predictions.select(*EPISODE_KEY, "breach_probability")
