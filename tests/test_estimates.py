"""Tests for sketch error bounds and prediction accuracy on holdout periods."""

import math
from collections import Counter
from datetime import date, datetime, timedelta
from statistics import fmean

import pytest

from carelane import plain_sql
from carelane.forecasts import queries as forecasts
from carelane.reports import queries as reports
from carelane.sources.schemas import STAGING
from tests.helpers import (
    assert_same_rows,
    by_plain_sql,
    day,
    collect_dicts,
    read_table,
    run_sql,
    values,
    write_inputs,
)


@pytest.fixture(scope="module")
def large_dir(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(params=["large_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_wait_percentiles_have_at_most_one_percent_rank_error(spark, folder):
    waits_by_group = {}
    for row in by_plain_sql(folder, "grouped_episodes"):
        if row["has_completed"]:
            wait_days = (
                row["first_completed_treat_date"] - row["rt_referral_date"]
            ) / timedelta(1)
            for group in (row["tumour_group"], None):
                waits_by_group.setdefault(group, []).append(wait_days)
    rows = collect_dicts(reports.approx_wait_percentiles(spark, folder))
    assert len(rows) == len(waits_by_group)
    for row in rows:
        sorted_waits = sorted(waits_by_group[row["tumour_group"]])
        size = row["episodes"]
        assert size == len(sorted_waits)
        for percentile in (50, 90, 95):
            min_rank = (percentile - 1) * size // 100
            max_rank = math.ceil((percentile + 1) * size / 100)
            assert (
                sorted_waits[max(min_rank, 1) - 1]
                <= row[f"p{percentile}_days"]
                <= sorted_waits[max_rank - 1]
            )


def test_patient_counts_are_within_five_percent(spark, folder):
    exact_rows = run_sql(
        folder,
        f"""SELECT machine, date_trunc('month', appt_date)::date AS appt_month, count(*) AS slots,
            count(DISTINCT r_number) AS patients
        FROM ({plain_sql.statement("int_rt_machine_appointments")})
        WHERE appt_type = 'PATIENT' AND machine IS NOT NULL AND appt_date IS NOT NULL
        GROUP BY CUBE (1, 2)""",
    )
    exact_counts = {
        (row["machine"], row["appt_month"]): row.pop("patients") for row in exact_rows
    }
    rows = collect_dicts(reports.approx_machine_patients(spark, folder))
    estimates = {
        (row["machine"], row["appt_month"]): row.pop("patients") for row in rows
    }
    assert_same_rows(rows, exact_rows)
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_all_frequent_ids_are_found_with_bounded_count_error(spark, folder):
    rows = collect_dicts(reports.approx_frequent_ids(spark, folder))
    for table, schema in STAGING.items():
        staged_rows = run_sql(folder, f"SELECT COLUMNS('_number') FROM {table}")
        table_estimates = [row for row in rows if row["table_name"] == table]
        for column in {"r_number", "nhs_number"} & set(schema.names):
            exact_counts = Counter(
                row[column] for row in staged_rows if row[column] is not None
            )
            total = exact_counts.total()
            column_estimates = [
                row for row in table_estimates if row["column_name"] == column
            ]
            frequent_ids = {
                value
                for value, count in exact_counts.items()
                if count >= max(10, total / 500)
            }
            assert frequent_ids <= {row["id_value"] for row in column_estimates}
            for row in column_estimates:
                assert row["filled_rows"] == total
                assert exact_counts[row["id_value"]] >= max(5, total / 1000)
                assert abs(
                    row["estimated_rows"] - exact_counts[row["id_value"]]
                ) <= math.ceil(total / 2000)


def test_sketches_keep_total_row_on_empty_input(spark, tmp_path):
    folder = write_inputs(tmp_path)
    assert values(
        reports.approx_machine_patients(spark, folder), "slots", "patients"
    ) == [(0, 0)]
    percentiles_df = reports.approx_wait_percentiles(spark, folder)
    assert values(percentiles_df, "episodes", "p50_days") == [(0, None)]
    assert reports.approx_frequent_ids(spark, folder).isEmpty()


def relative_squared_error(samples, scores, train_cutoff, label_cutoff):
    """Return the ratio of the model's holdout MSE to that of a per-category base rate.

    Samples are (patient, timestamp, category, label). Base rates come from the training period.
    """
    train_labels = {}
    for _, timestamp, category, label in samples:
        if timestamp < train_cutoff:
            train_labels.setdefault(category, []).append(label)
    base_rates = {category: fmean(labels) for category, labels in train_labels.items()}
    holdout = [
        sample
        for sample in samples
        if sample[:2] in scores and sample[1] < label_cutoff
    ]
    model_mse = fmean((scores[sample[:2]] - sample[3]) ** 2 for sample in holdout)
    return model_mse / fmean(
        (base_rates[category] - label) ** 2 for _, _, category, label in holdout
    )


def collect_scores(predictions_df):
    return {
        (patient, timestamp): score
        for patient, timestamp, score in predictions_df.collect()
    }


def test_breach_model_beats_referral_type_baseline(spark, large_dir):
    episodes = run_sql(
        large_dir,
        f"""SELECT r_number, rt_referral_date, min(activity_name),
            (min(first_completed_treat_date) < rt_referral_date + INTERVAL 32 day) IS NOT TRUE
        FROM ({plain_sql.statement("rt_episode_treatments")})
        JOIN rt_referral USING (r_number, rt_referral_date) GROUP BY 1, 2""",
    )
    samples = [tuple(row.values()) for row in episodes]
    scores = collect_scores(forecasts.predict_31_day_breach(spark, large_dir))
    assert set(scores) == {
        sample[:2] for sample in samples if sample[1] >= datetime(2025, 2, 2)
    }
    assert (
        relative_squared_error(
            samples, scores, datetime(2025, 1, 1), datetime(2025, 5, 20)
        )
        < 1
    )


def test_conversion_model_beats_rule_based_baseline(spark, large_dir):
    patients = run_sql(
        large_dir,
        f"""SELECT r_number, date_referred, (clinic_type ILIKE 'clin%') IS TRUE,
            EXISTS (FROM rt_referral WHERE r_number = patient.r_number
                AND rt_referral_date BETWEEN date_referred AND date_referred + INTERVAL 90 day)
        FROM ({plain_sql.statement("int_oncology_referrals")}) patient
        WHERE r_number IS NOT NULL AND date_referred IS NOT NULL""",
    )
    samples = [tuple(row.values()) for row in patients]
    scores = collect_scores(forecasts.predict_rt_conversion(spark, large_dir))
    assert set(scores) == {
        sample[:2] for sample in samples if sample[1] >= datetime(2025, 1, 1)
    }
    assert (
        relative_squared_error(
            samples, scores, datetime(2024, 10, 1), datetime(2025, 3, 24)
        )
        < 0.95
    )


def test_breach_scores_are_deterministic_and_ignore_future_data(
    spark, medium_dir, tmp_path
):
    cutoff = datetime(2025, 3, 1)
    history = {
        table: [
            row
            for row in read_table(medium_dir, table)
            if row[time_column] and row[time_column] < cutoff
        ]
        for table, time_column in [
            ("rt_referral", "rt_referral_date"),
            ("rt_treat", "first_treat_date"),
        ]
    }
    history_dir = write_inputs(tmp_path, **history)
    history_scores = collect_scores(forecasts.predict_31_day_breach(spark, history_dir))
    full_scores = collect_scores(forecasts.predict_31_day_breach(spark, medium_dir))
    assert history_scores and history_scores.items() <= full_scores.items()


def test_probability_defaults_to_half_without_training_data(spark, tmp_path):
    folder = write_inputs(
        tmp_path, oncology_intake=[{"r_number": "R1", "date_referred": day(0)}]
    )
    assert values(forecasts.predict_rt_conversion(spark, folder), "rt_probability") == [
        0.5
    ]


def test_weekly_forecast_is_no_worse_than_the_recent_mean(spark, large_dir):
    weekly_rows = run_sql(
        large_dir,
        """SELECT kind, date_trunc('week', rt_referral_date)::date AS week, count(*) AS n
        FROM (SELECT r_number, rt_referral_date, min(activity_name) AS kind FROM rt_referral
            WHERE r_number IS NOT NULL GROUP BY ALL) GROUP BY ALL""",
    )
    counts = Counter({(row["kind"], row["week"]): row["n"] for row in weekly_rows})
    recent_weeks = [date(2025, 4, 21) - timedelta(weeks=lag) for lag in range(1, 9)]
    rows = forecasts.forecast_weekly_referrals(spark, large_dir).collect()
    assert len(rows) == 8 * len({category for category, _ in counts})
    assert all(actual == counts[category, week] for category, week, actual, _ in rows)
    absolute_error = sum(abs(row.forecast - row.actual) for row in rows)
    means = {
        category: fmean(counts[category, week] for week in recent_weeks)
        for category, *_ in rows
    }
    assert absolute_error <= sum(
        abs(means[row.activity_name] - row.actual) for row in rows
    )


def test_forecast_ignores_future_referrals_and_is_non_negative(spark, tmp_path):
    start = datetime(2025, 4, 21)
    history = [("steady", week) for week in range(-30, 0)] + [
        (None, -25),
        ("new", 0),
        (None, 0),
    ]
    referrals = [
        {
            "r_number": str(i),
            "activity_name": category,
            "rt_referral_date": start + timedelta(7 * week),
        }
        for i, (category, week) in enumerate(history)
    ]
    forecast_df = forecasts.forecast_weekly_referrals(
        spark, write_inputs(tmp_path, rt_referral=referrals)
    )
    assert set(values(forecast_df, "activity_name", "forecast")) == {
        ("steady", 1.0),
        (None, 0.0),
    }
