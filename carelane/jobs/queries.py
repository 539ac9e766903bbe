"""Query entry points for warehouse jobs. ``warehouse_dir`` defaults to a scratch directory."""

from __future__ import annotations

from contextlib import suppress
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from carelane.clock import DEFAULT_CLOCK, RunClock
from carelane.ingest.rules import MERGE_RULES
from carelane.jobs.backfill import backfill, build_daily_trend
from carelane.jobs.refresh import LOAD_STAGES, RefreshStopped, rebuild, refresh
from carelane.jobs.registration import build_data_dictionary, register
from carelane.operators.repeats import count_rows
from carelane.operators.reshape import union_by_name
from carelane.plans.catalog import FACTS
from carelane.plans.machines import MACHINE_DAY
from carelane.plans.rt_events import EPISODE_KEY
from carelane.session import map_concurrently, new_scratch_path
from carelane.sources.schemas import STAGING
from carelane.sources.tables import Tables
from carelane.sources.warehouse import Warehouse

# Key columns for auditing each stored table. They identify most rows but may not be unique.
_AUDIT_COLUMNS = {
    **{feed: [rule.key] for feed, rule in MERGE_RULES.items()},
    "rt_referral": EPISODE_KEY,
    "oncology_clinic": STAGING["oncology_clinic"].names,
    "fact_oncology_pathway": ["r_number"],
    "fact_rt_pathway": EPISODE_KEY,
    "fact_rt_machine_capacity": MACHINE_DAY,
}


def daily_refresh(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    clock: RunClock = DEFAULT_CLOCK,
) -> DataFrame:
    """Load all eight feeds, rebuild and publish the warehouse, and return the full pathways."""
    warehouse = Warehouse(spark, warehouse_dir)
    return refresh(Tables(spark, input_dir), warehouse, clock)["fact_full_pathway"]


def daily_refresh_resume(
    spark: SparkSession, input_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Test recovery: interrupt a refresh twice, complete it, and return each table's row counts.

    The refresh stops after the first four loads and after the first fact table. The three attempts
    share no state except the warehouse directory.
    """
    warehouse_dir = new_scratch_path(spark, "warehouse")
    for stop_after in (LOAD_STAGES[3], "fact_oncology_pathway", None):
        with suppress(RefreshStopped):
            refresh(
                Tables(spark, input_dir),
                Warehouse(spark, warehouse_dir),
                clock,
                stop_after,
            )
    snapshot = Warehouse(spark, warehouse_dir).snapshot()

    def count_table_rows(table_name: str) -> DataFrame:
        counts_df = count_rows(snapshot.read(table_name), _AUDIT_COLUMNS[table_name])
        return counts_df.selectExpr(f"'{table_name}' as table_name", "*")

    return union_by_name(
        map_concurrently(spark, count_table_rows, (*LOAD_STAGES, *FACTS))
    )


def warehouse_rebuild(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    clock: RunClock = DEFAULT_CLOCK,
) -> DataFrame:
    """Rebuild and publish all lookups, views and facts from staging, and count their rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    models = rebuild(Tables(spark, input_dir), warehouse, clock)
    return union_by_name(
        df.selectExpr(f"'{name}' as model", "count(*) as row_count")
        for name, df in models.items()
    )


def warehouse_backfill(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = DEFAULT_CLOCK.today - timedelta(days=3),
    last_day: date = DEFAULT_CLOCK.today,
) -> DataFrame:
    """Backfill missed days and return the daily trend of waiting times, risk and capacity."""
    warehouse = Warehouse(spark, warehouse_dir)
    backfill(Tables(spark, input_dir), warehouse, first_day, last_day)
    return build_daily_trend(warehouse.snapshot(), first_day, last_day)


def publish_catalog(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    clock: RunClock = DEFAULT_CLOCK,
    namespace: str = "carelane",
) -> DataFrame:
    """Build and register the warehouse, then return its data dictionary from a new session."""
    inputs = Tables(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    rebuild(inputs, warehouse, clock)
    register(inputs, warehouse, clock, namespace)
    return build_data_dictionary(spark.newSession(), namespace)
