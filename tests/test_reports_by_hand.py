"""Tests for reports on small synthetic patient and machine datasets with hand-computed results."""

import pytest

from carelane.reports import queries
from tests.helpers import day, values, write_inputs


def make_referral(patient, referred_at):
    return {"r_number": patient, "nhs_number": patient, "rt_referral_date": referred_at}


def make_appointment(patient, scheduled_at, status="Completed"):
    timestamps = {"first_treat_date": scheduled_at, "ct_date": scheduled_at}
    return timestamps | {"r_number": patient, "appointment_status": status}


def make_machine_schedule(day_offset, *slots):
    """Build the rows of a machine-day open from 08:00 to 12:00, with slots given in hours."""
    entries = [
        ("ZZZZ1", None, 7, 8),
        (None, "Closed", 12, 13),
        *(("R1", None, *s) for s in slots),
    ]
    return [
        {"machine": "A", "r_number": patient, "activity_name": activity}
        | {"appt_start": day(day_offset, start), "appt_end": day(day_offset, end)}
        for patient, activity, start, end in entries
    ]


def test_sequence_faults_match_bookings_per_episode_for_returning_patients(
    spark, tmp_path
):
    tables = {"rt_referral": [], "rt_booking": [], "rt_ct": [], "rt_treat": []}
    episodes = [
        ("sound", -200, 2),
        ("sound", -50, 2),
        ("faulty", -200, -1),
        ("faulty", -50, 6),
    ]
    for patient, start, days_to_booking in episodes:
        booking = {"booking_due_date": day(start + 3), "booking_status": "Completed"}
        completion = {
            "r_number": patient,
            "booking_completed_date": day(start + days_to_booking),
        }
        tables["rt_referral"].append(make_referral(patient, day(start)))
        tables["rt_booking"].append(booking | completion)
        tables["rt_ct"].append(make_appointment(patient, day(start + 5)))
        tables["rt_treat"].append(make_appointment(patient, day(start + 9)))
    faults = queries.pathway_sequence_faults(spark, write_inputs(tmp_path, **tables))
    assert values(faults, "r_number", "rt_referral_date", "stage") == [
        ("faulty", day(-200), "referral to booking"),
        ("faulty", day(-50), "booking to scan"),
    ]


def test_treatment_curve_includes_unbooked_patients_and_closed_episodes(
    spark, tmp_path
):
    referral_days = {
        "early": -40,
        "late": -40,
        "unbooked": -30,
        "booked": -15,
        "cancelled": -40,
    }
    referrals = [
        make_referral(patient, day(start)) for patient, start in referral_days.items()
    ]
    referrals += [make_referral("referred again", day(start)) for start in (-7, 1)]
    treatments = [
        make_appointment("early", day(-30)),
        make_appointment("late", day(-20)),
        make_appointment("booked", day(9), "Open"),
        make_appointment("cancelled", day(-28), "Cancelled"),
    ]
    referrals += [make_referral("superseded", day(start)) for start in (-9, -3)]
    folder = write_inputs(tmp_path, rt_referral=referrals, rt_treat=treatments)
    curve = sorted(queries.rt_time_to_treatment_curve(spark, folder).collect())
    assert [(row.day, row.waiting, row.treated) for row in curve] == [
        (3, 8, 0),
        (6, 7, 0),
        (7, 6, 0),
        (10, 5, 1),
        (12, 4, 0),
        (15, 3, 0),
        (20, 2, 1),
        (30, 1, 0),
    ]
    assert [row.share_treated for row in curve] == pytest.approx(
        [0] * 3 + [0.2] * 3 + [0.6] * 2
    )


def test_waiting_list_history_at_threshold_boundaries(spark, tmp_path):
    monday = -4
    referral_times = [
        day(monday - age, hours) for age in (0, 32, 63) for hours in (0, 1)
    ]
    referrals = [make_referral(str(n), start) for n, start in enumerate(referral_times)]
    treatments = [
        make_appointment(row["r_number"], day(9), "Open") for row in referrals
    ]
    for patient, treated_at in [
        ("just treated", day(monday, -1)),
        ("treated at midnight", day(monday)),
    ]:
        referrals.append(make_referral(patient, day(monday - 3)))
        treatments.append(make_appointment(patient, treated_at))
    folder = write_inputs(tmp_path, rt_referral=referrals, rt_treat=treatments)
    history = queries.rt_waiting_list_history(spark, folder).drop("tumour_group")
    assert max(history.collect()) == (day(monday).date(), 5, 3, 1, 63)


def test_occupancy_counts_overlaps_once_and_stops_at_closing(spark, tmp_path):
    slots = make_machine_schedule(
        0, (8.5, 9.5), (8.5, 9.5), (9, 9.75), (11, 14), (10.5, 10)
    )
    occupancy = queries.machine_occupancy(
        spark, write_inputs(tmp_path, machine_appointments=slots)
    )
    columns = (
        "busy_minutes",
        "double_booked_minutes",
        "idle_minutes",
        "longest_idle_minutes",
    )
    assert values(occupancy, *columns) == [(135, 30, 105, 75)]


def test_spare_capacity_clears_backlog_but_does_not_carry_over(spark, tmp_path):
    demand_by_day = {0: 5, 1: 3.5, 4: 3.5, 5: 1, 6: 4.25}
    slots = [
        slot
        for offset, hours in demand_by_day.items()
        for slot in make_machine_schedule(offset, (8, 8 + hours))
    ]
    folder = write_inputs(tmp_path, machine_appointments=slots)
    backlog = sorted(queries.machine_backlog_carryover(spark, folder).collect())
    assert [row[2:] for row in backlog] == [(60, 1), (30, 2), (0, 0), (0, 0), (15, 1)]
