"""Small lookup tables: urgency (RCR) categories, their targets and diagnosis code ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelane.operators.merge import upsert
from carelane.operators.ranking import assert_unique
from carelane.operators.reshape import create_local_dataframe
from carelane.sources.schemas import INPUTS, parse_schema
from carelane.sources.tables import Tables
from carelane.sources.warehouse import Change

CATEGORIES = "dim_rcr_category"
TARGETS = "dim_rcr_targets"
ICD_RANGES = "icd_ranges"

# ECAD-to-treatment target for each urgency category, in days and optionally in hours.
RCR_TARGETS = (
    ("CAT1", 17, None),
    ("CAT2", 31, None),
    ("CAT3", 14, None),
    ("CAT3+", 5, None),
    ("CAT4", 2, 48),
)

# The standard ICD-10 ranges: tumour group, first code, last code, include flag, priority.
STANDARD_ICD_RANGES = (
    ("EXCLUDE", "D352", "D354", 0, 1),
    ("EXCLUDE", "C632", "C632", 0, 1),
    ("EXCLUDE", "C578", "C579", 0, 1),
    ("EXCLUDE", "D443", "D445", 0, 1),
    ("Brain (other)", "C751", "C753", 1, 2),
    ("Brain (other)", "D18", "D18", 1, 2),
    ("Brain (other)", "D32", "D33", 1, 2),
    ("Brain (other)", "D352", "D354", 1, 2),
    ("Brain (other)", "D42", "D43", 1, 2),
    ("Brain (other)", "D443", "D445", 1, 2),
    ("Brain (malignant)", "C70", "C72", 1, 3),
    ("Anus", "C21", "C21", 1, 3),
    ("Bladder", "C67", "C67", 1, 3),
    ("Bone", "C40", "C41", 1, 3),
    ("Breast", "C50", "C50", 1, 3),
    ("Breast (DCIS)", "D05", "D05", 1, 3),
    ("Cervix", "C53", "C53", 1, 3),
    ("Eye", "C69", "C69", 1, 3),
    ("Gallbladder", "C23", "C23", 1, 3),
    ("Kidney", "C64", "C64", 1, 3),
    ("Liver", "C22", "C22", 1, 3),
    ("Melanoma", "C43", "C43", 1, 3),
    ("Mesothelioma", "C45", "C45", 1, 3),
    ("Non-melanoma skin cancer", "C44", "C44", 1, 3),
    ("Oesophagus", "C15", "C15", 1, 3),
    ("Pancreas", "C25", "C25", 1, 3),
    ("Penis", "C60", "C60", 1, 3),
    ("Prostate", "C61", "C61", 1, 3),
    ("Scrotum", "C632", "C632", 1, 2),
    ("Small intestine", "C17", "C17", 1, 3),
    ("Stomach", "C16", "C16", 1, 3),
    ("Testes", "C62", "C62", 1, 3),
    ("Thymus", "C37", "C37", 1, 3),
    ("Vagina", "C52", "C52", 1, 3),
    ("Vulva", "C51", "C51", 1, 3),
    ("Colorectal", "C18", "C20", 1, 5),
    ("Lung", "C33", "C34", 1, 5),
    ("Head and neck", "C00", "C14", 1, 5),
    ("Head and neck", "C30", "C32", 1, 5),
    ("Urinary tract", "C65", "C66", 1, 5),
    ("Urinary tract", "C68", "C68", 1, 5),
    ("Uterus", "C54", "C55", 1, 5),
    ("Ovary", "C56", "C56", 1, 5),
    ("Ovary", "C57", "C57", 1, 6),
    ("Cancer of unknown primary", "C77", "C80", 1, 5),
    ("Kaposi sarcoma", "C46", "C46", 1, 5),
    ("Heart/mediastinum/pleura", "C38", "C39", 1, 5),
    ("Soft tissue", "C47", "C49", 1, 5),
    ("Other malignant", "C24", "C26", 1, 6),
    ("Other malignant", "C63", "C63", 1, 6),
    ("Other malignant", "C76", "C76", 1, 6),
    ("Other malignant", "C97", "C97", 1, 6),
    ("Endocrine (excl brain)", "C73", "C75", 1, 6),
    ("Haematological (lymphoma)", "C81", "C86", 1, 5),
    ("Haematological (non-lymphoma)", "C88", "C88", 1, 5),
    ("Haematological (non-lymphoma)", "C90", "C96", 1, 5),
    ("Haematological (non-lymphoma)", "D45", "D47", 1, 5),
    ("Haematological (non-lymphoma)", "E85", "E85", 1, 5),
    ("In situ", "D00", "D07", 1, 5),
    ("In situ", "D09", "D09", 1, 5),
    ("Benign", "D10", "D17", 1, 10),
    ("Benign", "D19", "D31", 1, 10),
    ("Benign", "D34", "D36", 1, 10),
    ("Uncertain/Unknown", "D37", "D41", 1, 8),
    ("Uncertain/Unknown", "D44", "D44", 1, 8),
    ("Uncertain/Unknown", "D48", "D48", 1, 8),
)


def standard_categories(spark: SparkSession) -> DataFrame:
    """Return the default mapping from booking task name to category."""
    rows = [(f"Bookings {category}", category) for category, _, _ in RCR_TARGETS]
    return create_local_dataframe(
        spark, rows, parse_schema("raw_activity_name rcr_category")
    )


def standard_targets(spark: SparkSession) -> DataFrame:
    """Return the default target for each category."""
    schema = parse_schema("rcr_category target_days:int target_hours:int")
    return create_local_dataframe(spark, RCR_TARGETS, schema)


def load_categories(tables: Tables) -> DataFrame:
    """Load the stored categories (auto-broadcast if small), or fall back to the five defaults."""
    return tables.stored_or(
        CATEGORIES, lambda: F.broadcast(standard_categories(tables.spark))
    )


def targets(tables: Tables) -> DataFrame:
    """Load the stored targets (auto-broadcast if small), or fall back to the five defaults."""
    return tables.stored_or(
        TARGETS, lambda: F.broadcast(standard_targets(tables.spark))
    )


def seed_rcr_lookups(change: Change) -> None:
    """Create the category and target lookups, or merge the defaults into the existing ones.

    Existing task names keep their category, preserving local additions and edits. Targets for the
    standard categories are reset. Seeding fails on a duplicate stored key or a null required value.
    """
    stored = change.base
    categories_df = standard_categories(stored.spark)
    targets_df = standard_targets(stored.spark)
    if CATEGORIES in stored:
        existing_df = stored.read(CATEGORIES)
        categories_df = existing_df.unionByName(
            categories_df.join(existing_df, "raw_activity_name", "left_anti")
        )
        categories_df = _validate_lookup(
            categories_df, "raw_activity_name", "rcr_category"
        )
    if TARGETS in stored:
        update_cols = ["target_days", "target_hours"]
        targets_df = upsert(
            stored.read(TARGETS), targets_df, "rcr_category", update_cols
        ).drop("action")
        targets_df = _validate_lookup(targets_df, "rcr_category", "target_days")
    change.replace(CATEGORIES, categories_df.coalesce(1))
    change.replace(TARGETS, targets_df.coalesce(1))


def seed_icd_ranges(change: Change, inputs: Tables) -> DataFrame:
    """Store the service's custom diagnosis ranges, adding any missing standard ranges."""
    ranges_df = inputs.over(change.base)[ICD_RANGES]
    standard_df = create_local_dataframe(
        inputs.spark, STANDARD_ICD_RANGES, INPUTS[ICD_RANGES]
    )
    return change.replace(
        ICD_RANGES, ranges_df.unionByName(standard_df.subtract(ranges_df))
    )


def _validate_lookup(lookup_df: DataFrame, key: str, value_col: str) -> DataFrame:
    assertion = F.assert_true(
        F.isnotnull(value_col), f"{value_col} is missing from a lookup row"
    )
    return assert_unique(lookup_df, key).filter(F.isnull(assertion))
