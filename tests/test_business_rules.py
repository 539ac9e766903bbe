"""Boundary tests for business rules, with hand-calculated expected values for synthetic patients."""

from datetime import timedelta

import pytest

from carelane.clock import DEFAULT_CLOCK
from carelane.plans import catalog, lookups, queries
from carelane.sources.tables import Tables
from tests.helpers import day, collect_dicts, make_dataframe, values, write_inputs


def build_rows_by_key(spark, folder, model_name, key_column, tables):
    rows = collect_dicts(
        catalog.load_model(
            model_name, Tables(spark, write_inputs(folder, **tables)), DEFAULT_CLOCK
        )
    )
    return {row[key_column]: row for row in rows}


def get_column_values(rows, keys, column):
    return [rows[str(key)][column] for key in keys]


def test_oncology_thresholds(spark, tmp_path):
    tables = {"oncology_intake": [], "oncology_clinic": []}
    for wait_days in (14, 15, 21, 22, 83, 84, 85, None):
        patient = {"r_number": str(wait_days), "nhs_number": f"9{wait_days}"}
        tables["oncology_intake"].append(patient | {"date_referred": day(-22)})
        if wait_days:
            visit = {
                "booking_date": day(-22),
                "appointment_date": day(wait_days - 22, hours=9),
            }
            tables["oncology_clinic"].append(visit | {"nhs_number": f"9 {wait_days}"})
    rows = build_rows_by_key(
        spark, tmp_path, "fact_oncology_pathway", "r_number", tables
    )
    assert get_column_values(rows, [14, 15, 21, 22], "clinic_rag") == [
        "GREEN",
        "AMBER",
        "AMBER",
        "RED",
    ]
    assert get_column_values(rows, [21, 22, 83, 84, 85], "patient_group") == [
        "Historic",
        "Future Booked",
        "Future Booked",
        "Waiting",
        "Deferred Follow-up",
    ]
    assert get_column_values(rows, [None, 83, 85, 21, 84], "patient_group_sort") == [
        1,
        2,
        3,
        4,
        99,
    ]
    assert get_column_values(rows, [15, 21, 84], "wait_week_bucket") == [
        "2-3 Weeks",
        "3-4 Weeks",
        "8+ Weeks",
    ]
    assert rows["None"]["days_received_to_triage"] == 0


def test_radiotherapy_thresholds(spark, tmp_path):
    tables = {"rt_referral": [], "rt_booking": [], "rt_ecad": [], "rt_treat": []}

    def add_patient(patient_id, referred_at, status, treated_at):
        ids = {"r_number": str(patient_id), "nhs_number": str(patient_id)}
        tables["rt_referral"].append(ids | {"rt_referral_date": referred_at})
        tables["rt_booking"].append(ids | {"activity_name": "Bookings CAT1"})
        tables["rt_ecad"].append(
            ids | {"ecad": referred_at, "appointment_status": "CANCELLED"}
        )
        tables["rt_treat"].append(
            ids | {"first_treat_date": treated_at, "appointment_status": status}
        )

    for wait_days in (17, 18, 24, 25, 31, 32):
        add_patient(wait_days, day(-50), "Completed", day(wait_days - 50, hours=23))
    for days_ago, wait_days in [(10, 17), (11, 18), (17, 31), (18, 32)]:
        add_patient(-days_ago, day(-days_ago), "Open", day(wait_days - days_ago))
    rows = build_rows_by_key(spark, tmp_path, "fact_rt_pathway", "r_number", tables)
    assert get_column_values(rows, [31, 32, -10], "cwt_31_day_flag") == [1, 0, 0]
    bands = ["Within Target", "Minor Breach", "Minor Breach", "Major Breach", None]
    assert (
        get_column_values(rows, [17, 18, 24, 25, -10], "rcr_performance_band") == bands
    )
    patient_ids = [-10, -11, -17, -18, 17]
    rag_statuses = ["GREEN", "AMBER", "AMBER", "RED", "Unbooked"]
    assert get_column_values(rows, patient_ids, "booking_rag_status") == rag_statuses
    risk_groups = ["Within Target", "At Risk", "At Risk", "Breaching", "Completed"]
    assert get_column_values(rows, patient_ids, "operational_risk_group") == risk_groups


def test_predicted_breach_overdue_and_clinical_delay_flags(spark, tmp_path):
    table_names = (
        "rt_referral",
        "rt_booking",
        "rt_ecad",
        "rt_treat",
        "oncology_intake",
    )
    tables = {name: [] for name in table_names}

    def add_patient(patient_id, referred_at, ecad, booked_at=None, treated_at=None):
        status = "Completed" if treated_at else "Open"
        task = {"activity_name": "Bookings CAT1", "booking_status": "Completed"}
        rows = (
            {"rt_referral_date": referred_at},
            task | {"booking_completed_date": booked_at},
            {"ecad": ecad},
            {"first_treat_date": treated_at or day(5), "appointment_status": status},
            {"date_referred": referred_at},
        )
        for table, row in zip(table_names, rows):
            tables[table].append(
                row | {"r_number": patient_id, "nhs_number": patient_id}
            )

    add_patient("on the day", day(-62), day(-30), booked_at=day(-13, 23))
    add_patient("an hour over", day(-62, -1), day(-30), booked_at=day(-12))
    add_patient("a day over", day(-63), day(-30))
    add_patient("prompt", day(-50), day(-36), booked_at=day(-1), treated_at=day(-19))
    add_patient("excused", day(-50), day(-35), treated_at=day(-18))
    add_patient("late", day(-50), day(-36), treated_at=day(-18))
    rows = build_rows_by_key(spark, tmp_path, "fact_rt_pathway", "r_number", tables)
    cases = ["on the day", "an hour over", "a day over", "prompt"]
    assert get_column_values(rows, cases, "predicted_breach_days") == [0, 1, None, None]
    assert get_column_values(rows, cases, "predicted_breach_flag") == [0, 1, 0, 0]
    assert get_column_values(rows, cases, "overdue_62_day") == [0, 1, 1, 0]
    assert get_column_values(rows, cases, "days_to_62_breach") == [0, 0, -1, None]
    assert get_column_values(rows, cases, "currently_breaching_62_flag") == [0, 0, 1, 0]
    assert get_column_values(
        rows, ["prompt", "excused", "late"], "valid_clinical_delay_flag"
    ) == [0, 1, 0]


def test_legacy_oncology_rules(spark, tmp_path):
    visits = {
        "seen": (day(-30), day(0)),
        "later today": (day(-30, 1), day(0, 9)),
        "84 days": (day(-40), day(44)),
        "85 days": (day(-40), day(45)),
        "unbooked": None,
    }
    referral = {"date_referred": day(-41, 12), "referral_source": "SRH"}
    intake = [
        referral | {"r_number": patient_id, "nhs_number": patient_id}
        for patient_id in visits
    ]
    clinic = [
        {
            "nhs_number": patient_id,
            "booking_date": visit[0],
            "appointment_date": visit[1],
        }
        for patient_id, visit in visits.items()
        if visit
    ]
    intake.append(referral | {"r_number": "twice", "no_opa": "Duplicate"})
    folder = write_inputs(tmp_path, oncology_intake=intake, oncology_clinic=clinic)
    legacy_df = queries.fact_oncology_pathway_legacy(spark, folder)
    rows = {row["r_number"]: row for row in collect_dicts(legacy_df)}
    assert rows.keys() == visits.keys()
    groups = [
        "Historic",
        *["Future Booked"] * 2,
        "Deferred Follow-up",
        "External Provider",
    ]
    assert get_column_values(rows, visits, "patient_group") == groups
    assert get_column_values(rows, visits, "patient_group_sort") == [4, 2, 2, 3, 1]
    assert get_column_values(rows, visits, "wait_days_for_chart") == [
        41,
        40,
        84,
        85,
        41,
    ]
    assert get_column_values(rows, visits, "future_booked_wait_days") == [
        None,
        41,
        85,
        None,
        None,
    ]
    assert get_column_values(rows, visits, "last_30_day_booking_flag") == [
        0,
        1,
        0,
        0,
        0,
    ]


def test_capacity_thresholds(spark, tmp_path):
    slots, opening_time = [], day(0, 8)

    def add_machine(name, open_minutes, demand=None, lost_minutes=None):
        def add_slot(start, end, **fields):
            times = (
                opening_time + timedelta(minutes=offset) for offset in (start, end)
            )
            slots.append(
                dict(
                    zip(("appt_start", "appt_end"), times), machine=str(name), **fields
                )
            )

        add_slot(-30, 0, r_number="ZZZZ1")
        add_slot(open_minutes, open_minutes + 30, activity_name="Closed")
        if demand:
            add_slot(0, demand, r_number="R1")
            add_slot(0, demand, r_number="R2", appointment_status="Cancelled")
        if lost_minutes:
            add_slot(1, lost_minutes + 1)

    demands = [75, 76, 90, 91, 100, 101, None]
    for demand in demands:
        add_machine(demand, 100, demand)
    add_machine("half", 80, demand=23)
    add_machine("swamped", 61, demand=10, lost_minutes=66)
    add_machine("one hour", 60)
    tables = {"machine_appointments": slots}
    rows = build_rows_by_key(
        spark, tmp_path, "fact_rt_machine_capacity", "machine", tables
    )
    statuses = ["OK", *["Moderate"] * 2, *["High Pressure"] * 2, "Over Capacity", "OK"]
    assert get_column_values(rows, demands, "capacity_status") == statuses
    assert get_column_values(rows, ["half", "swamped", None], "utilisation_pct") == [
        28.8,
        1000.0,
        None,
    ]
    assert "one hour" not in rows


def test_seeded_icd10_ranges_map_codes_to_tumour_groups(spark, warehouse, tmp_path):
    expected_groups = {
        "c50.9": "Breast",
        "C25.0": "Pancreas",
        "D05.1": "Breast (DCIS)",
        "C63.2": "Other malignant",
        "D35.2": "Benign",
        "C75.1": "Endocrine (excl brain)",
        "Y01": "Our own",
        "Z51.0": "Unmapped",
        None: "Missing ICD",
    }
    custom_range = dict(
        tumour_group="Our own", code_start="Y00", code_end="Y09", include_flag=1
    )
    custom_dir = write_inputs(tmp_path / "own", icd_ranges=[custom_range])
    for _ in range(2):
        seeded_df = queries.dim_icd10_seed(spark, custom_dir, warehouse.root)
        assert seeded_df.count() == 1 + 66
    referrals = [
        dict(rt_referral_date=day(i), diagnosis_icd10=code)
        for i, code in enumerate(expected_groups)
    ]
    folder = write_inputs(
        tmp_path / "seeded", icd_ranges=collect_dicts(seeded_df), rt_referral=referrals
    )
    result_df = queries.rt_episode_tumour_group(spark, folder)
    assert dict(values(result_df, "diagnosis_icd10", "tumour_group")) == expected_groups


def test_reseeding_keeps_edited_categories_and_resets_targets(spark, warehouse):
    custom_categories = [("Bookings CAT1", "CAT4"), ("Urgent", "LOCAL")]
    custom_targets = [("CAT1", 99, 1), ("LOCAL", 3, None)]
    warehouse.replace(
        lookups.CATEGORIES,
        make_dataframe(spark, "raw_activity_name rcr_category", custom_categories),
    )
    target_columns = "rcr_category target_days:int target_hours:int"
    warehouse.replace(
        lookups.TARGETS, make_dataframe(spark, target_columns, custom_targets)
    )
    with warehouse.change() as txn:
        lookups.seed_rcr_lookups(txn)
    categories = values(
        warehouse.read(lookups.CATEGORIES), "raw_activity_name", "rcr_category"
    )
    assert len(categories) == 6 and set(custom_categories) < set(categories)
    targets_df = warehouse.read(lookups.TARGETS)
    assert values(targets_df, *targets_df.columns) == [
        *lookups.RCR_TARGETS,
        custom_targets[1],
    ]


def test_seeding_rejects_null_category(spark, warehouse):
    invalid_df = make_dataframe(
        spark, "raw_activity_name rcr_category", [("Urgent", None)]
    )
    warehouse.replace(lookups.CATEGORIES, invalid_df)
    with pytest.raises(
        Exception, match="rcr_category is missing"
    ), warehouse.change() as txn:
        lookups.seed_rcr_lookups(txn)
