"""End-to-end tests of the daily refresh: full runs, resumed runs and validation failures."""

from datetime import datetime

import pytest

from carelane import cli
from carelane.clock import DEFAULT_CLOCK
from carelane.ingest.loads import LoadError
from carelane.ingest.rules import KEYED_FEEDS
from carelane.jobs import queries
from carelane.jobs.refresh import LOAD_STAGES, RUN_LOG, STAGES, rebuild, refresh
from carelane.plans import catalog
from carelane.queries import QUERIES
from carelane.reports.changes import pathway_changes
from carelane.sources.tables import Tables
from carelane.sources.warehouse import Warehouse
from tests import brute_force
from tests.awkward_data import generate_edge_case_tables
from tests.helpers import (
    TODAY,
    assert_same_rows,
    to_multiset,
    by_plain_sql,
    day,
    collect_dicts,
    make_feed_file,
    read_table,
    values,
    write_inputs,
    write_part,
)


@pytest.fixture(scope="module")
def loaded_dir(medium_dir, tmp_path_factory):
    """An input folder with staging tables loaded by the brute-force reference implementation."""
    files = read_table(medium_dir, "extract_files")
    tables = {
        name: read_table(medium_dir, name) for name in (*LOAD_STAGES, "icd_ranges")
    }
    for feed in KEYED_FEEDS:
        tables[feed] = brute_force.load(
            tables[feed], brute_force.get_latest_extract(files, feed), TODAY
        )
    tables["oncology_clinic"] += brute_force.get_latest_workbook_rows(
        read_table(medium_dir, "clinic_workbooks")
    )
    return write_inputs(tmp_path_factory.mktemp("loaded"), **tables)


@pytest.fixture(scope="module")
def refreshed(spark, medium_dir, tmp_path_factory):
    """The warehouse root after one refresh, and the view that the refresh returned."""
    root = str(tmp_path_factory.mktemp("refreshed"))
    return root, queries.daily_refresh(spark, medium_dir, root)


def test_refresh_publishes_pathways_from_loaded_tables(spark, refreshed, loaded_dir):
    root, pathways = refreshed
    assert_same_rows(pathways, by_plain_sql(loaded_dir, "fact_full_pathway"))
    assert all(spark.catalog.tableExists(name) for name in catalog.MODELS)
    log_entries = values(Warehouse(spark, root).read(RUN_LOG), "stage", "outcome")
    assert set(log_entries) == {(stage, "completed") for stage in STAGES}


@pytest.mark.parametrize(
    "name",
    [
        "waiting_time_compliance",
        "oncology_rule_change_impact",
        "machine_backlog_carryover",
        "pathway_stage_waits",
        "rt_waiting_list_history",
        "rt_demand_outlook",
    ],
)
def test_warehouse_reports_read_materialized_facts(spark, refreshed, loaded_dir, name):
    report = QUERIES[name](spark, refreshed[0])
    assert all("/fact_" in file for file in report.inputFiles())
    assert_same_rows(report, by_plain_sql(loaded_dir, name))


def test_resuming_completed_refresh_only_updates_run_log(spark, refreshed, medium_dir):
    warehouse = Warehouse(spark, refreshed[0])
    before = warehouse.snapshot().tables
    assert not cli.main(
        ["refresh", "--resume", "--input", medium_dir, "--warehouse", refreshed[0]]
    )
    after = warehouse.snapshot().tables
    assert [name for name in after if after[name] != before[name]] == [RUN_LOG]


def test_cli_sql_command_queries_published_models(
    spark, refreshed, loaded_dir, tmp_path
):
    statement = "select * from int_rt_treat_summary"
    assert not cli.main(
        ["sql", refreshed[0], statement, "--output", f"{tmp_path}/out.parquet"]
    )
    assert_same_rows(
        read_table(tmp_path, "out"), by_plain_sql(loaded_dir, "int_rt_treat_summary")
    )


def test_refresh_resumed_twice_matches_uninterrupted_run(spark, medium_dir, loaded_dir):
    tables = {name: read_table(loaded_dir, name) for name in LOAD_STAGES}
    tables |= {name: by_plain_sql(loaded_dir, name) for name in catalog.FACTS}
    expected = [
        dict(table_name=name, row_count=len(rows), distinct_rows=len(to_multiset(rows)))
        for name, rows in tables.items()
    ]
    assert_same_rows(queries.daily_refresh_resume(spark, medium_dir), expected)


@pytest.mark.parametrize(
    "scan_files, message",
    [
        ([], "has no extract"),
        ([make_feed_file("rt_ct", day(0), "CT Date\n")], "is rejected"),
    ],
)
def test_invalid_feed_fails_refresh_before_any_table_changes(
    spark, warehouse, tmp_path, scan_files, message
):
    files = [
        make_feed_file(feed, day(0), [])
        for feed in ("rt_referral", "rt_booking", "rt_ecad")
    ]
    folder = write_inputs(tmp_path, extract_files=files + scan_files)
    with pytest.raises(LoadError, match=f"rt_ct {message}"):
        refresh(Tables(spark, folder), warehouse, DEFAULT_CLOCK)
    assert list(warehouse.snapshot().tables) == [RUN_LOG]
    assert values(warehouse.read(RUN_LOG), "stage", "outcome") == [("rt_ct", "failed")]


def test_rebuild_overwrites_existing_facts(spark, warehouse, small_dir):
    inputs = Tables(spark, small_dir)
    rebuild(inputs, warehouse, DEFAULT_CLOCK.at(datetime(2025, 1, 1)))
    models = rebuild(inputs, warehouse, DEFAULT_CLOCK)
    for name in (*catalog.FACTS, "dim_rcr_category", "dim_rcr_targets"):
        assert_same_rows(models[name], by_plain_sql(small_dir, name))


def make_daily_feed_files(extracted_at, **records):
    return [
        make_feed_file(feed, extracted_at, records.get(feed, []))
        for feed in KEYED_FEEDS
    ]


def test_resume_after_failed_validation_and_after_rebuild(spark, warehouse, tmp_path):
    folder = write_inputs(tmp_path, extract_files=make_daily_feed_files(day(-1)))

    def run_cli(*args):
        return cli.main([*args, "--input", folder, "--warehouse", warehouse.root])

    assert run_cli("refresh", "--run-time", str(day(-1, 6))) == 0
    new_records = {
        "rt_booking": [{"activity_instance_id": "new"}],
        "rt_referral": [{"r_number": "R1"}],
    }
    write_part(
        tmp_path,
        "extract_files",
        make_daily_feed_files(day(0), rt_ct="CT Date\n", **new_records),
    )
    assert run_cli("refresh", "--run-time", str(day(0, 6))) == 1
    write_part(tmp_path, "extract_files", [make_feed_file("rt_ct", day(0, 7), [])])
    for args in (["refresh", "--resume"], ["rebuild"], ["refresh", "--resume"]):
        assert run_cli(*args) == 0
        assert values(warehouse.read("rt_booking"), "activity_instance_id") == ["new"]
        assert values(warehouse.read("rt_referral"), "r_number", "nhs_number") == [
            ("R1", None)
        ]


@pytest.mark.parametrize(
    "name",
    ["oncologist_breach_worklist", "oncology_rule_change_impact", "fact_full_pathway"],
)
def test_warehouse_reports_use_requested_as_of_date(spark, refreshed, loaded_dir, name):
    later_clock = DEFAULT_CLOCK.at(day(30, 6))
    expected = collect_dicts(QUERIES[name](spark, loaded_dir, later_clock))
    assert to_multiset(expected) != to_multiset(by_plain_sql(loaded_dir, name))
    assert_same_rows(QUERIES[name](spark, refreshed[0], later_clock), expected)


def changes_by_brute_force(old_folder, new_folder):
    key_columns = ("r_number", "rt_referral_date", "booking_nhs_number")

    def get_pathway_states(folder):
        states = {}
        for model, column in [
            ("rt_pathway_status", "rt_pathway_status"),
            ("pathway_milestones", "next_treatment_date"),
        ]:
            for row in by_plain_sql(folder, model):
                states.setdefault(tuple(map(row.get, key_columns)), []).append(
                    row[column]
                )
        return states

    old = get_pathway_states(old_folder)
    new = get_pathway_states(new_folder)
    columns = (
        *key_columns,
        "old_status",
        "old_next_treatment",
        "new_status",
        "new_next_treatment",
    )
    return [
        dict(
            zip(
                columns,
                [
                    *pathway,
                    *old.get(pathway, [None] * 2),
                    *new.get(pathway, [None] * 2),
                ],
            ),
            change=(
                "added"
                if pathway not in old
                else "changed" if pathway in new else "removed"
            ),
        )
        for pathway in old | new
        if old.get(pathway) != new.get(pathway)
    ]


def test_pathway_changes_match_brute_force_on_edge_cases(spark, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    folders = []
    for version in range(2):
        sampled_tables = {
            name: [
                row
                for n, row in enumerate(tables[name])
                if n % modulus in remainders[version]
            ]
            for name, modulus, remainders in [
                ("rt_referral", 9, (range(8), range(1, 9))),
                ("rt_treat", 30, ([0, 1], [1, 2])),
                ("rt_booking", 5, ([0, 1], [1, 2])),
            ]
        }
        folders.append(write_inputs(tmp_path / str(version), **tables | sampled_tables))
    expected = changes_by_brute_force(*folders)
    assert {row["change"] for row in expected} == {"added", "removed", "changed"}
    assert_same_rows(
        pathway_changes(*(Tables(spark, folder) for folder in folders)), expected
    )


def test_load_changes_match_diff_between_builds(spark, medium_dir, loaded_dir):
    expected = changes_by_brute_force(medium_dir, loaded_dir)
    assert expected
    assert_same_rows(QUERIES["rt_pathway_load_changes"](spark, medium_dir), expected)
