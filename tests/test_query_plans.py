"""Tests for physical plan properties that affect performance on a cluster."""

import re

import pytest

from carelane.queries import QUERIES
from tests.helpers import day, make_feed_file, values, write_inputs

ID_COLUMN = "activity_instance_id"
SLOW_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|SinglePartition"
)


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(query_name, mode="simple"):
        QUERIES[query_name](spark, small_dir).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "fact_full_pathway",
        "machine_time_by_tumour_group",
        "machine_occupancy",
        "unlinked_events",
        "rt_waiting_list_history",
        "rt_demand_outlook",
        "extract_top_keys",
    ],
)
def test_no_nested_loop_joins_python_udfs_or_single_partition_stages(plan_of, name):
    assert not SLOW_OPERATORS.search(plan_of(name))


def test_query_scans_only_required_tables_and_columns(plan_of):
    plan = plan_of("rt_breach_risk", "formatted")
    expected_tables = {
        "rt_referral",
        "rt_booking",
        "rt_ecad",
        "rt_treat",
        "oncology_intake",
    }
    assert set(re.findall(r"/(\w+)\.parquet", plan)) == expected_tables
    assert not re.search("ReadSchema.*(activity_note|delay_reason|pas_number)", plan)


def test_event_and_booking_joins_share_one_episode_shuffle(spark, small_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    QUERIES["rt_booking_risk"](session, small_dir).explain()
    single_key_shuffles = re.findall(
        r"hashpartitioning\(\w+#\d+, \d+\)", capsys.readouterr().out
    )
    assert len(single_key_shuffles) == len(
        ["referrals by national id", "episodes", "events", "bookings"]
    )


def test_partial_deduplication_runs_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit.*Partial", plan_of("int_rt_referral"))


def test_extract_filters_are_pushed_down_to_scan(plan_of):
    plan = plan_of("intake_export_for_day", "formatted")
    (pushed_filters,) = re.findall("PushedFilters.*", plan)
    assert (
        "EqualTo(feed,oncology_intake)" in pushed_filters
        and "GreaterThanOrEqual(path" in pushed_filters
    )


def test_machine_appointments_are_scanned_once(plan_of):
    assert plan_of("machine_occupancy").count("FileScan") == 1


@pytest.fixture(scope="module")
def placeholder_dir(tmp_path_factory):
    """Write skewed inputs where 30,000 patients share a placeholder ID, giving 900 million pathways.

    Referrals span the 30 days up to today, and all bookings were completed today.
    """
    patients = [
        {"r_number": "TEMP", "nhs_number": str(number)} for number in range(30_000)
    ]
    completed_booking = {
        "booking_status": "Completed",
        "booking_completed_date": day(0),
    }
    visit = {"r_number": "TEMP", "appointment_status": "Completed", ID_COLUMN: "1"}
    new_booking = {"r_number": "TEMP", "nhs_number": "new", ID_COLUMN: "new"}
    extracts = {"rt_referral": [], "rt_booking": [new_booking], "rt_treat": []}
    return write_inputs(
        tmp_path_factory.mktemp("placeholder"),
        rt_referral=[
            row | {"rt_referral_date": day(-i / 1000)} for i, row in enumerate(patients)
        ],
        rt_booking=[
            row | completed_booking | {ID_COLUMN: row["nhs_number"]} for row in patients
        ],
        rt_treat=[visit | {"first_treat_date": day(0)}],
        rt_ct=[visit | {"ct_date": day(2)}],
        extract_files=[
            make_feed_file(feed, day(0), records) for feed, records in extracts.items()
        ],
    )


def test_pathway_counts_avoid_episode_booking_fan_out(spark, placeholder_dir):
    report_df = QUERIES["waiting_time_compliance"](spark, placeholder_dir)
    assert values(report_df, "treated", "rate_31") == [(900_000_000, 1.0)] * 2
    waits_df = QUERIES["pathway_stage_waits"](spark, placeholder_dir)
    assert values(waits_df, "stage", "pathways", "mean_days", "max_days") == [
        ("days_booking_to_ct", 900_000_000, 2, 2),
        ("days_rt_to_booking", 900_000_000, 14.5, 29),
    ]


def test_fault_and_change_queries_join_only_reported_pairs(spark, placeholder_dir):
    faults_df = QUERIES["pathway_sequence_faults"](spark, placeholder_dir)
    assert faults_df.groupBy("stage").count().collect() == [
        ("scan to treatment", 30_000)
    ]
    changes_df = QUERIES["rt_pathway_load_changes"](spark, placeholder_dir)
    change_counts_df = changes_df.groupBy("change", "booking_nhs_number").count()
    assert change_counts_df.collect() == [("added", "new", 30_000)]


def test_hot_key_does_not_recompute_oncology_join(spark, placeholder_dir, capsys):
    QUERIES["fact_full_pathway"](spark, placeholder_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "oncology_intake.parquet" not in plan
    assert len(set(re.findall(r"/episodes-\w+", plan))) == 1
