"""I-Match fingerprints with randomised lexicons (Kołcz, Chowdhury and Alspector, KDD 2004).

The *lexicon* contains the terms whose inverse document frequency (IDF) is within a range: more
common terms are uninformative, and rarer ones are mostly noise. A *signature* is the hash of a
text's sorted distinct lexicon terms. Changing one term changes it, so a *fingerprint* adds
signatures over random subsets of the lexicon, some of which exclude the changed term. The subsets
halve in size until none of a text's terms remain, so that both short and long texts have subsets
with only a few terms.

This module uses only built-in Spark functions. Terms are represented as 64-bit hashes.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelane.llm.columns import (
    ColumnOrName,
    stashed_column_names,
    restore_columns,
    sanitize_text,
)
from carelane.session import materialize_with_count

# Each of five series repeatedly halves the lexicon, and every half split off becomes a subset.
# All fingerprints include the first ten halvings, plus further ones until no terms remain.
SUBSETS_PER_SIZE = 5
FIRST_HALVINGS = 10

MAX_BROADCAST_TERMS = 4_000_000


def fit_lexicon(
    docs: DataFrame,
    text: ColumnOrName = "text",
    min_idf: float = 0.85,
    max_idf: float = 8.0,
) -> DataFrame:
    """Return the ``term`` hashes whose IDF, ``ln(documents / document frequency)``, is in range.

    Terms are lower-cased runs of letters and digits, counted over all documents. The lexicon has
    at most ``exp(max_idf)`` times as many terms as the average document, regardless of corpus size.
    A small lexicon gets a broadcast hint; a larger one uses a shuffle join.

    Duplicates inflate their terms' document frequency. The default range allows terms in up to
    42.7% of documents, so a text whose duplicates make up a third of the corpus retains each term
    that appears in at most 14% of the other documents.
    """
    idf = F.log(F.lit(docs.count()) / F.col("count"))
    frequencies = (
        docs.select(F.explode(_hash_terms(text)).alias("term")).groupBy("term").count()
    )
    in_range_df = frequencies.filter(idf.between(min_idf, max_idf)).select("term")
    lexicon, n_terms = materialize_with_count(in_range_df, "lexicon")
    return F.broadcast(lexicon) if n_terms <= MAX_BROADCAST_TERMS else lexicon


def fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    *,
    keep: Sequence[str] = ("doc_id",),
    text: ColumnOrName = "text",
    min_terms: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return the ``keep`` columns and a ``fingerprint`` array of signatures for each document.

    The first signature covers the whole lexicon, and documents that share it are near duplicates.
    The others cover the subsets, and are null where a subset contains none of the text's terms. A
    text with fewer than ``min_terms`` lexicon terms falls back to all of its terms for every
    signature, to avoid false matches and missed near duplicates. Fingerprint length is logarithmic
    in the number of terms, and a given index refers to the same subset in every fingerprint.

    Texts are not truncated, and null is treated as empty. Null ids and duplicate rows are kept. A
    ``keep`` column named ``fingerprint`` is replaced. Texts are never shuffled, and term hashes
    are shuffled only if ``docs`` is not already partitioned by a ``keep`` column.
    """
    passthrough_df = docs.select(*keep)
    # Duplicate rows are collapsed and counted, but only within a partition, which bounds the count.
    key_cols = [*stashed_column_names(passthrough_df), "partition"]
    postings = (
        docs.select(*keep, F.spark_partition_id(), _hash_terms(text))
        .toDF(*key_cols, "terms")
        .withColumn("all_terms", F.xxhash64(F.sort_array("terms")))
        .select(
            *key_cols, "all_terms", F.posexplode_outer("terms").alias("place", "term")
        )
        .join(
            lexicon.select(F.col("term").alias("listed")),
            F.expr("term = listed"),
            "left",
        )
        .withColumn("is_first", F.expr("place is null or place = 0"))
    )
    documents = postings.groupBy(*key_cols, "all_terms").agg(
        F.collect_set("listed").alias("listed"),
        F.expr("collect_set(term) filter (where listed is null)").alias("unlisted"),
        F.count_if("is_first").alias("copies"),
    )
    has_min_terms = F.size("listed") >= min_terms
    terms_to_hash = F.when(has_min_terms, F.col("listed")).otherwise(
        F.concat("listed", "unlisted")
    )
    documents = _with_subsets(
        documents.withColumn("terms", F.sort_array(terms_to_hash)), seed
    )
    sigs = F.transform(
        "subsets", lambda terms: F.when(F.size(terms) > 0, F.xxhash64(terms))
    )
    hashed_df = documents.withColumn(
        "fingerprint", F.concat(F.array(F.xxhash64("terms")), sigs)
    )
    exploded_df = hashed_df.withColumn("copy", F.expr("explode(sequence(1, copies))"))
    return restore_columns(exploded_df, passthrough_df, "fingerprint")


def estimate_jaccard(one: ColumnOrName, other: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity of two texts' lexicon terms from their fingerprints.

    Returns 1 if the first signatures match. Otherwise, a signature matches if its subset contains
    a shared term and no differing terms. Each time the fraction of differing terms halves, one more
    subset size can match. A text with too few lexicon terms is compared on all of its terms.
    """
    matches = F.filter(
        F.zip_with(one, other, lambda a, b: a == b), lambda is_equal: is_equal
    )
    estimate = 1 - F.pow(0.5, F.size(matches) / SUBSETS_PER_SIZE)
    return F.when(F.get(one, 0) == F.get(other, 0), 1.0).otherwise(estimate)


def format_fingerprint(fingerprint: ColumnOrName) -> Column:
    """Format the signatures as colon-separated hex, leaving null signatures empty."""
    hex_strings = F.transform(
        fingerprint, lambda signature: F.lpad(F.hex(signature), 16, "0")
    )
    return F.lower(F.array_join(hex_strings, ":", ""))


def _hash_terms(text: ColumnOrName) -> Column:
    words = F.regexp_extract_all(
        F.lower(sanitize_text(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))


def _with_subsets(documents: DataFrame, seed: int) -> DataFrame:
    """Add ``subsets``, the ``terms`` in each subset. Further halvings come last, ordered by size.

    Each series rehashes its remaining terms and assigns them to subsets by the lowest set bit.
    """

    def assign_subset(term: Column, series: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(term, series, F.lit(seed)), 1)
        halvings = F.bit_count(F.bitwise_not(bits).bitwiseAND(bits - 1))
        return F.struct(
            term.alias("term"), (halvings * SUBSETS_PER_SIZE + series).alias("place")
        )

    def assign_remaining_terms(remaining_terms: Column, series: Column) -> Column:
        return F.transform(remaining_terms, lambda term: assign_subset(term, series))

    extra_subsets_sql = """transform(
        array_repeat(0, coalesce(array_max(remaining.place) + 1, 0)),
        (unused, number) -> filter(remaining, one -> one.place = number).term)"""
    return (
        documents.withColumn("halved", _first_halvings(seed))
        .withColumn(
            "remaining", F.flatten(F.transform("halved.rest", assign_remaining_terms))
        )
        .withColumn(
            "subsets", F.concat(F.flatten("halved.taken"), F.expr(extra_subsets_sql))
        )
    )


def _first_halvings(seed: int) -> Column:
    """Split ``terms`` on random hash bits into ``taken`` subsets and the ``rest``, per series."""
    bits = random.Random(seed).sample(range(64), SUBSETS_PER_SIZE * FIRST_HALVINGS)

    def build_series_sql(index: int) -> str:
        return f"""aggregate(
            array({", ".join(map(str, bits[index::SUBSETS_PER_SIZE]))}),
            (terms as rest, cast(array() as array<array<bigint>>) as taken),
            (so_far, bit) -> (
                filter(so_far.rest, term -> bit_get(term, bit) = 0) as rest,
                array_append(so_far.taken, filter(so_far.rest, term -> bit_get(term, bit) = 1))
                    as taken))"""

    return F.array(
        *(F.expr(build_series_sql(index)) for index in range(SUBSETS_PER_SIZE))
    )
