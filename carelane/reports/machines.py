"""Reports on treatment machine utilisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelane.clock import RunClock
from carelane.functions.rules import only_if
from carelane.functions.times import (
    MICROS_PER_MINUTE,
    day_of,
    elapsed,
    month_start,
    week_start,
)
from carelane.operators.hot_keys import HotKeys
from carelane.operators.intervals import (
    EventSource,
    aggregate_in_intervals,
    join_latest_containing_interval,
)
from carelane.operators.reshape import union_by_name, cube_with_totals
from carelane.plans.machines import (
    MACHINE_DAY,
    open_day_entries,
    filter_patient_slots,
    pressure,
)
from carelane.plans.rt_episodes import EPISODE_BOUNDS
from carelane.plans.rt_events import IS_COMPLETED
from carelane.session import materialize
from carelane.standards import OUTLOOK_DAYS, RT_REFERRAL_STANDARD_DAYS

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def weekly_utilisation(capacity: DataFrame) -> DataFrame:
    """Return each machine's weekly utilisation alongside that of the previous calendar week."""
    previous_week_window = (
        Window.partitionBy("machine")
        .orderBy(F.unix_date("week_commencing"))
        .rangeBetween(-7, -7)
    )
    return (
        capacity.groupBy("machine", week_start("appt_date").alias("week_commencing"))
        .agg(
            F.expr("count(*) as open_days"),
            F.expr("count_if(capacity_status = 'Over Capacity') as over_capacity_days"),
            F.expr("count_if(capacity_status = 'High Pressure') as high_pressure_days"),
            F.expr("sum(lost_minutes) as lost_minutes"),
            F.expr("sum(net_capacity_minutes) as net_capacity_minutes"),
            F.expr("sum(zeroifnull(demand_minutes)) as demand_minutes"),
        )
        .withColumn(
            "utilisation", F.expr("demand_minutes / greatest(net_capacity_minutes, 1)")
        )
        .withColumn(
            "previous_utilisation", F.max("utilisation").over(previous_week_window)
        )
    )


def occupancy(entries: DataFrame) -> DataFrame:
    """Compute busy, double-booked and idle minutes per open machine-day from `diary_entries`.

    A sweep line over slot start and end times counts the concurrent slots. The opening and
    closing markers add zero-weight endpoints that bound the sweep.
    """

    def build_endpoint_expr(time_col: str, step: int) -> str:
        clipped_time = f"least(greatest({time_col}, capacity_start), capacity_end)"
        weight = f"if(for_patient and appt_end > appt_start, {step}, 0)"
        return f"struct({clipped_time} as at, {weight} as step)"

    day_window = Window.partitionBy(*MACHINE_DAY).orderBy("at")
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    segments = (
        open_day_entries(entries)
        .selectExpr(
            "*",
            f"inline(array({build_endpoint_expr('appt_start', 1)}, {build_endpoint_expr('appt_end', -1)}))",
        )
        .filter("step != 0 or at in (capacity_start, capacity_end)")
        .withColumns(
            {
                "running": F.sum("step").over(running_window),
                "micros": elapsed("microsecond", "at", F.lead("at").over(day_window)),
            }
        )
    )
    measures = {
        "busy_minutes": F.sum(only_if("running >= 1", "micros")),
        "double_booked_minutes": F.sum(only_if("running >= 2", "micros")),
        "idle_minutes": F.sum(only_if("running = 0", "micros")),
        "longest_idle_minutes": F.max(only_if("running = 0", "micros")),
    }
    return segments.groupBy(*MACHINE_DAY).agg(
        *(
            (F.zeroifnull(micros) / MICROS_PER_MINUTE).alias(name)
            for name, micros in measures.items()
        )
    )


def backlog_carryover(capacity: DataFrame) -> DataFrame:
    """Compute each machine's unmet demand carried over from one open day to the next.

    A backlog floored at zero equals the running total of excess demand minus that total's
    running minimum, so two window aggregates replace the recursion.
    """
    running_window = Window.partitionBy("machine").orderBy("appt_date")
    excess_micros = (
        F.expr("zeroifnull(demand_minutes) - net_capacity_minutes") * MICROS_PER_MINUTE
    )
    running_min = F.least(F.min("total").over(running_window), F.lit(0))
    last_zero_backlog_day = F.zeroifnull(
        F.max(only_if("backlog = 0", "day")).over(running_window)
    )
    return (
        capacity.withColumns(
            {
                "total": F.sum(F.rint(excess_micros).cast("long")).over(running_window),
                "day": F.row_number().over(running_window),
            }
        )
        .withColumn("backlog", F.col("total") - running_min)
        .select(
            *MACHINE_DAY,
            F.expr(f"backlog / {MICROS_PER_MINUTE} as backlog_minutes"),
            (F.col("day") - last_zero_backlog_day).alias("days_behind"),
        )
    )


def demand_outlook(
    likely_patients: DataFrame,
    episodes: DataFrame,
    capacity: DataFrame,
    clock: RunClock,
) -> DataFrame:
    """Return likely patients, booked treatment starts and spare machine time per upcoming day."""
    today = day_of(clock.midnight())
    horizon = day_of(clock.midnight(OUTLOOK_DAYS))
    date_spine = likely_patients.sparkSession.tvf.explode(
        F.sequence(today, horizon)
    ).toDF("outlook_date")
    metric_dfs = [
        likely_patients.selectExpr(
            "date(first_clinic_date) as outlook_date", "1 as expected_clinics"
        ),
        episodes.filter("has_completed = 0").selectExpr(
            "date(next_treatment_date) as outlook_date", "1 as booked_starts"
        ),
        capacity.selectExpr(
            "appt_date as outlook_date",
            "1 as machines_open",
            "greatest(net_capacity_minutes - zeroifnull(demand_minutes), 0) as spare_minutes",
        ),
    ]
    combined = union_by_name([date_spine, *metric_dfs]).filter(
        F.col("outlook_date").between(today, horizon)
    )
    return combined.groupBy("outlook_date").agg(
        *(F.expr(f"zeroifnull(sum({name})) as {name}") for name in combined.columns[1:])
    )


def time_by_tumour_group(
    appointments: DataFrame, episodes: DataFrame, hot: HotKeys
) -> DataFrame:
    """Sum patient time on the machines per tumour group and month, counting each slot once."""
    slots = filter_patient_slots(appointments).filter("appt_end > appt_start")
    duration = elapsed("microsecond", "appt_start", "appt_end") / 1_000_000
    slots = slots.select(
        "r_number", "appt_start", F.expr("1L as slots"), duration.alias("seconds")
    )
    totals = F.expr("sum(slots) as slots"), F.expr("sum(seconds) as seconds")

    def join_slots_to_episodes(
        branch_hot_keys: HotKeys, slots: DataFrame, intervals: DataFrame
    ) -> DataFrame:
        if branch_hot_keys:
            slots = materialize(
                slots.groupBy("r_number", "appt_start").agg(*totals), "slots"
            )
        return join_latest_containing_interval(
            slots,
            intervals,
            key="r_number",
            time="appt_start",
            hot=branch_hot_keys,
            **EPISODE_BOUNDS,
        )

    intervals = episodes.select("r_number", *EPISODE_BOUNDS.values(), "tumour_group")
    group_cols = ["tumour_group", "appt_month"]
    per_episode = (
        hot.route("r_number", [slots, intervals], join_slots_to_episodes)
        .fillna("No Episode", ["tumour_group"])
        .withColumn("appt_month", month_start("appt_start"))
        .groupBy(*group_cols, "r_number", "rt_referral_date")
        .agg(*totals)
    )
    return per_episode.groupBy(*group_cols).agg(
        F.expr("sum(slots) as slots"),
        F.expr("sum(seconds) / 60 as minutes"),
        F.expr("count(rt_referral_date) as episodes"),
    )


def waits_by_pressure(
    episodes: DataFrame, treatments: DataFrame, capacity: DataFrame, hot: HotKeys
) -> DataFrame:
    """Summarise treated episodes' waits by tumour group and load on the first treatment's machine.

    Load is measured over the 31 days from referral. Episodes are pre-aggregated per machine and
    day, so a window over each machine's dates replaces a range join.
    """
    treatment_struct = "struct(first_treat_date as time, resource_name is null, resource_name as machine)"
    completed = EventSource(
        treatments.filter(IS_COMPLETED),
        "first_treat_date",
        {"first": (F.min, treatment_struct)},
    )
    intervals = episodes.select("r_number", *EPISODE_BOUNDS.values(), "tumour_group")
    if hot:
        intervals = materialize(intervals, "episodes")
    wait_days = elapsed("day", "rt_referral_date", "first.time")
    daily_referrals = (
        aggregate_in_intervals(
            intervals, [completed], key="r_number", hot=hot, **EPISODE_BOUNDS
        )
        .filter("first is not null")
        .withColumns(
            {"machine": F.col("first.machine"), "appt_date": day_of("rt_referral_date")}
        )
        .groupBy(*MACHINE_DAY, "tumour_group")
        .agg(
            F.expr("count(*) as episodes"),
            F.count_if(wait_days <= RT_REFERRAL_STANDARD_DAYS).alias("within_31"),
            F.sum(wait_days).alias("days"),
        )
    )
    date_window = Window.partitionBy("machine").orderBy(F.unix_date("appt_date"))

    def sum_lookahead_micros(minutes_col: str) -> Column:
        micros = F.rint(F.col(minutes_col) * MICROS_PER_MINUTE).cast("long")
        return F.sum(micros).over(
            date_window.rangeBetween(0, RT_REFERRAL_STANDARD_DAYS)
        )

    daily_load = capacity.select(*MACHINE_DAY, "demand_minutes", "net_capacity_minutes")
    return (
        union_by_name([daily_referrals, daily_load])
        .withColumn("demand", F.zeroifnull(sum_lookahead_micros("demand_minutes")))
        .withColumn("net_capacity", sum_lookahead_micros("net_capacity_minutes"))
        .filter("episodes is not null")
        .withColumn(
            "pressure",
            F.when(F.isnull("net_capacity"), "Unknown").otherwise(pressure()),
        )
        .groupBy("tumour_group", "pressure")
        .agg(
            F.expr("sum(episodes) as episodes"),
            F.expr("sum(within_31) as within_31"),
            F.expr("sum(days) / sum(episodes) as mean_wait_days"),
        )
    )


def patients_served(appointments: DataFrame) -> DataFrame:
    """Count slots and approximate distinct patients over a cube of machine and month.

    HyperLogLog sketches are built once per machine and month, then merged for the totals.
    """
    group_cols = ["machine", "appt_month"]
    sketches = (
        filter_patient_slots(appointments.filter("machine is not null"))
        .groupBy("machine", month_start("appt_start").alias("appt_month"))
        .agg(
            F.expr("count(*) as slots"),
            F.hll_sketch_agg(F.xxhash64("r_number"), _SKETCH_BITS).alias("patients"),
        )
    )
    return cube_with_totals(
        sketches,
        group_cols,
        F.expr("zeroifnull(sum(slots)) as slots"),
        F.expr("hll_sketch_estimate(hll_union_agg(patients)) as patients"),
    ).drop("is_total")
