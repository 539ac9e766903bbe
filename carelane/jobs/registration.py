"""Register warehouse tables and models in the Spark catalog so any SQL client can query them.

Each is registered as a permanent view over Parquet folders. Replacing a view is a single operation
that deletes no data, and querying it does not require this package.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelane.clock import RunClock
from carelane.operators.reshape import union_by_name
from carelane.plans import catalog
from carelane.session import map_concurrently
from carelane.sources.drop_folders import FOLDERS
from carelane.sources.filesystem import FileSystem
from carelane.sources.schemas import INPUTS
from carelane.sources.tables import Tables
from carelane.sources.warehouse import Change, Warehouse

REGISTERED_NAMES = (*(name for name in INPUTS if name not in FOLDERS), *catalog.MODELS)


def register(
    inputs: Tables, warehouse: Warehouse, clock: RunClock, namespace: str
) -> None:
    """Create or replace views in a namespace over the current data of all tables and models.

    Stored and input tables are not copied; other models are written to the warehouse first. The
    views stay pinned to this state until they are registered again. If the namespace does not
    exist, it is created under the warehouse root.
    """
    spark = inputs.spark
    with warehouse.change() as change:
        tables = inputs.over(change.base)
        view_queries = map_concurrently(
            spark,
            lambda name: _prepare_view_sql(name, tables, change, clock),
            REGISTERED_NAMES,
        )
    location = FileSystem(spark, warehouse.root).qualified(
        f"{warehouse.root}/_namespace"
    )
    spark.sql(
        f"create namespace if not exists {namespace} location {{home}}", home=location
    )
    for name, query in zip(REGISTERED_NAMES, view_queries):
        spark.sql(f"create or replace view {namespace}.{name} as {query}")


def build_data_dictionary(spark: SparkSession, namespace: str) -> DataFrame:
    """Return the data type, row count and null count for each column of each registered view."""

    def profile_view(name: str) -> DataFrame:
        df = spark.table(f"{namespace}.{name}")
        column_stats_sql = ", ".join(
            f"""('{name}' as object_name, '{column}' as column_name, '{data_type}' as data_type,
                count(*) as row_count, count(*) - count(`{column}`) as null_count)"""
            for column, data_type in df.dtypes
        )
        return df.selectExpr(f"inline(array({column_stats_sql}))")

    return union_by_name(map_concurrently(spark, profile_view, REGISTERED_NAMES))


def _prepare_view_sql(
    name: str, tables: Tables, change: Change, clock: RunClock
) -> str:
    """Return a query over a table's or model's Parquet files, writing them first if needed."""
    if tables.is_stored(name) or name in INPUTS:
        df = tables[name]
    else:
        df = catalog.load_model(name, tables, clock)
    root = change.base.root
    folders = list(change.base.folders(name))
    if name in INPUTS and not tables.is_stored(name) and df.inputFiles():
        root = tables.input_dir
        folders = [f"{name}.parquet"]
    if not folders:
        change.replace(f"published_{name}", df)
        folders = list(change.view.folders(f"published_{name}"))
    root = FileSystem(tables.spark, root).qualified(root)
    return (
        f"select {', '.join(df.columns)} from parquet.`{root}/{{{','.join(folders)}}}`"
    )
