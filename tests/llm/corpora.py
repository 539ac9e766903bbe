"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}


def generate_text(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


# Covers nulls in each column, blank and very long texts, and duplicate rows, ids and texts.
EDGE_CASE_DOCUMENTS = [
    (1, None, "en", "a"),
    (2, "", "en", "a"),
    (3, " \t\n\x0b\x0c\r ", None, "b"),
    (4, "One", "en", None),
    (5, "ÄÖ ünï çode 😀 text", "de", None),
    (6, generate_text(6, 150_000), "en", "b"),
    (7, generate_text(7, 60), "en", "a"),
    (7, generate_text(7, 60), "en", "a"),
    (7, generate_text(8, 60), "en", "c"),
    (None, generate_text(7, 60), "en", "c"),
    (None, generate_text(9, 40), None, None),
    (None, None, None, None),
    (-9, "12 345 !?", "de", "c"),
    (2**62, generate_text(8, 60), "en", "é"),
]


def table(name: str, rows: Sequence[Sequence]) -> pa.Table:
    """Build an Arrow table with the named corpus schema; omitted trailing columns are null."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_documents(spark, rows: Sequence[Sequence]) -> DataFrame:
    return spark.createDataFrame(table("documents", rows))


def write_corpus(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write all corpus tables to ``folder`` and return its path; unspecified tables are empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def with_extra_columns(df: DataFrame, names: str) -> DataFrame:
    """Add literal columns containing their own names, plus some with edge-case names and types."""
    extra_columns = [
        F.lit(name).alias(name) for name in [*names.split(), "_0", "_1", "a.b `c`"]
    ]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("settings")
    )


def run_sql(folder: str, statement: str) -> list[dict]:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        result = conn.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
