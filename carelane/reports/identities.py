"""Reports on conflicting, linked and placeholder patient IDs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane.functions.rules import classify, only_if
from carelane.functions.text import remove_id_spaces
from carelane.operators.components import connected_components
from carelane.operators.hot_keys import salted_left_join
from carelane.operators.reshape import union_by_name, union_with_tag
from carelane.session import materialize
from carelane.standards import DUMMY_PATIENT_PREFIX, UNKNOWN_NHS_NUMBER

# Per ID column: a prefix that prevents collisions between ID types, and a validity predicate.
_ID_KINDS = {
    "r_number": ("R:", f"not startswith(r_number, '{DUMMY_PATIENT_PREFIX}')"),
    "nhs_number": ("N:", f"nhs_number != '{UNKNOWN_NHS_NUMBER}'"),
    "pas_number": ("P:", "true"),
}

# An ID is frequent if it reaches both the minimum row count and a 1/denominator share of the rows.
_MIN_FREQUENT_ROWS = 10
_FREQUENT_SHARE_DENOMINATOR = 500

# Tracking this many IDs limits the sketch's overcount for any ID to 0.03% of the rows.
_MAX_ITEMS_TRACKED = 10_000
_TOP_K = 2 * _FREQUENT_SHARE_DENOMINATOR
_SKETCHES_PER_BATCH = 256


def id_conflicts(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return the patients recorded under more than one NHS number across the source tables."""
    id_pairs = union_with_tag(
        {
            name: df.select("r_number", "nhs_number").dropna()
            for name, df in sources.items()
        },
        "source",
    )
    source_names = sorted(sources)
    source_flags = [F.expr(f"bool_or({name}) as {name}") for name in source_names]
    per_raw_number = id_pairs.groupBy("r_number", "nhs_number").agg(
        F.expr("count(*) as uses"),
        *(F.expr(f"bool_or(source = '{name}') as {name}") for name in source_names),
    )
    per_clean_number = per_raw_number.groupBy(
        "r_number", remove_id_spaces("nhs_number").alias("number")
    ).agg(F.expr("count(*) as spellings"), F.expr("sum(uses) as uses"), *source_flags)
    source_labels = [only_if(F.bool_or(name), F.lit(name)) for name in source_names]
    return (
        per_clean_number.groupBy("r_number")
        .agg(
            F.expr("sum(spellings) as spellings"),
            F.expr("count(*) as numbers"),
            classify({"spacing": "count(*) = 1"}, "different ids").alias("conflict"),
            F.expr("min(struct(-uses, number)).number as usual_nhs_number"),
            F.concat_ws(";", *source_labels).alias("sources"),
        )
        .filter("spellings > 1")
    )


def identity_clusters(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Assign each ID to a connected component, linking IDs that appear in the same row."""
    id_rows = union_by_name(
        df.select(*(name for name in _ID_KINDS if name in df.columns))
        for df in sources.values()
    )
    prefixed_ids = {
        name: F.expr(f"if({name} != '' and {is_valid}, '{prefix}' || {name}, null)")
        for name, (prefix, is_valid) in _ID_KINDS.items()
    }
    # Link each row's non-null IDs in a cycle; a single ID gets a self-loop.
    edges_expr = """inline(array(
        (r_number as a, coalesce(nhs_number, pas_number, r_number) as b),
        (nhs_number as a, coalesce(pas_number, r_number, nhs_number) as b),
        (pas_number as a, coalesce(r_number, nhs_number, pas_number) as b)))"""
    edges = (
        id_rows.withColumns({name: remove_id_spaces(name) for name in _ID_KINDS})
        .withColumns(prefixed_ids)
        .selectExpr(edges_expr)
        .filter("a is not null")
    )
    members = materialize(connected_components(edges), "members")
    clusters = members.groupBy("component").agg(
        F.expr("min(node) as cluster_id"),
        F.expr("count(*) as cluster_size"),
        F.expr("count_if(startswith(node, 'R:')) as r_numbers"),
    )
    clustered_ids = salted_left_join(members, clusters, "component", "node")
    return clustered_ids.drop("component").withColumnRenamed("node", "identifier")


def frequent_ids(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return the patient IDs overrepresented in a table, such as dummy and placeholder values.

    Each column is summarised by a fixed-size frequent-items sketch, which avoids shuffling the IDs.
    The per-task sketches are merged in two stages so that no single task receives them all.
    """

    def estimate_top_ids(df: DataFrame) -> DataFrame:
        id_cols = [name for name in ("r_number", "nhs_number") if name in df.columns]
        batched = df.withColumn(
            "lot", F.expr(f"spark_partition_id() div {_SKETCHES_PER_BATCH}")
        )
        batch_sketches = batched.groupBy("lot").agg(
            *(F.expr(f"count({name}) as filled_{name}") for name in id_cols),
            *(
                F.expr(
                    f"approx_top_k_accumulate({name}, {_MAX_ITEMS_TRACKED}) as {name}"
                )
                for name in id_cols
            ),
        )
        summary_structs = ", ".join(
            f"""struct('{name}' as column_name, sum(filled_{name}) as filled_rows,
                approx_top_k_estimate(approx_top_k_combine({name}, {_MAX_ITEMS_TRACKED}), {_TOP_K}) as top
            )""" for name in id_cols
        )
        # Group by a constant so that an empty table yields no row, and hence no sketch to read.
        merged = batch_sketches.groupBy(F.lit(True)).agg(
            F.expr(f"array({summary_structs}) as summaries")
        )
        return merged.select(F.inline("summaries"))

    return (
        union_with_tag(
            {name: estimate_top_ids(df) for name, df in sources.items()}, "table_name"
        )
        .selectExpr("*", "inline(top) as (id_value, estimated_rows)")
        .filter(f"id_value is not null and estimated_rows >= {_MIN_FREQUENT_ROWS}")
        .filter(f"estimated_rows * {_FREQUENT_SHARE_DENOMINATOR} >= filled_rows")
        .select(
            "table_name", "column_name", "id_value", "filled_rows", "estimated_rows"
        )
    )
