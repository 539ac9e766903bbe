"""Predefined queries over a corpus folder of documents, labels, embeddings and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelane.llm import bpe, language, quality
from carelane.llm.columns import row_hash, word_count
from carelane.llm.corpus import (
    LANGUAGE_HOLD_OUT,
    MAX_EPOCHS,
    QUALITY_HOLD_OUT,
    SOURCE_WEIGHTS,
    read_table,
)
from carelane.llm.mixing import cycling_weights, mix_sources
from carelane.llm.search import quantise, top_inner_products
from carelane.llm.sharding import shuffle_into_shards
from carelane.llm.simhash import near_duplicate_groups
from carelane.llm.token_counts import token_count
from carelane.llm.vocabulary import load_vocabulary
from carelane.llm.warc.reader import header_field, read_warc
from carelane.llm.warc.writer import PAGE_ID_FIELD, base32, write_warc
from carelane.operators.hot_keys import salted_left_join
from carelane.session import materialize, new_scratch_path


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of ids and text."""
    tokens_df = bpe.with_tokens(
        read_table(spark, folder, "documents"), load_vocabulary(tokenizer)
    )
    return tokens_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 512
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over ``limit`` tokens."""
    sizes_df = read_table(spark, folder, "documents").select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        token_count("text", load_vocabulary(tokenizer)).alias("n_tokens"),
    )
    return sizes_df.withColumn("over_limit", F.col("n_tokens") > limit)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score and classify each document with a quality model trained without held-out labels."""
    docs_df = read_table(spark, folder, "documents")
    is_held_out = QUALITY_HOLD_OUT.holds()
    model = quality.fit_quality_model(
        docs_df, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    score = quality.quality_score("text", model)
    scored_df = docs_df.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= quality.MIN_SCORE).cast("int")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs_df = read_table(spark, folder, "documents")
    is_held_out = LANGUAGE_HOLD_OUT.holds()
    prediction = language.predict_language(
        "text", language.fit_language_model(docs_df.filter(~is_held_out))
    )
    predicted_df = docs_df.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    )
    return predicted_df.selectExpr(
        "doc_id", "held_out", "guess.language as lang_pred", "guess.score"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Shuffle documents into shards of equal row counts, returning their positions and checksums.

    ``size`` is the text length in bytes plus eight for the id. ``grown_shard`` is always null
    because adding a shard would reshuffle every row.
    """
    docs_df = read_table(spark, folder, "documents").select("doc_id", "text")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(docs_df, shards).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_embeddings(
    spark: SparkSession, folder: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Return the top ``k`` inner-product matches for each vector with id divisible by ``every``.

    Embeddings are quantised in steps of 1/256.
    """
    vectors_df = read_table(spark, folder, "embeddings").select(
        "vec_id", quantise("embedding", 256).alias("vector")
    )
    return top_inner_products(
        vectors_df.filter(F.col("vec_id") % every == 0), vectors_df, k
    )


def archive_round_trip(
    spark: SparkSession, folder: str, archives: str | None = None
) -> DataFrame:
    """Write pages to WARC files, read them back and resolve each revisit to its response record.

    Sizes and digests are computed from the payloads read back, not taken from the headers.
    """
    archives = archives or new_scratch_path(spark, "archives")
    write_warc(read_table(spark, folder, "pages"), archives)
    records_df = read_warc(spark, archives).select(
        header_field(PAGE_ID_FIELD).cast("long").alias("page_id"),
        "record_type",
        "offset",
        F.coalesce("refers_to", "record_id").alias("response_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        base32(F.sha1("payload")).alias("payload_digest"),
    )
    records_df = materialize(records_df, "records")
    payload_cols = ["payload_bytes", "payload_digest"]
    responses_df = records_df.filter("record_type = 'response'").selectExpr(
        "response_id", "page_id as original", *payload_cols
    )
    resolved_df = salted_left_join(
        records_df.drop(*payload_cols), responses_df, "response_id", "offset"
    )
    refers_to = "if(record_type = 'revisit', original, null) as refers_to"
    return resolved_df.selectExpr("page_id", *payload_cols, "record_type", refers_to)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count and first position in the weighted mix."""
    sizes_df = read_table(spark, folder, "documents").select(
        "doc_id",
        "source",
        word_count("text").alias("size"),
        row_hash("*").alias("content"),
        F.monotonically_increasing_id().alias("row"),
    )
    docs_df = materialize(sizes_df, "documents")
    weights = cycling_weights(*SOURCE_WEIGHTS)
    mix = mix_sources(
        docs_df, weights, size="size", identity="content", max_epochs=MAX_EPOCHS
    )
    sample_stats_df = mix.rows.groupBy("row").agg(
        F.sum("size").alias("taken"),
        F.min(F.struct("epoch", "shard", "slot")).alias("first"),
    )
    return (
        docs_df.join(sample_stats_df, "row", "left")
        .join(
            mix.targets.withColumnRenamed("source", "name"), F.expr("source <=> name")
        )
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "zeroifnull(taken) as taken",
            "first.shard as first_shard",
            "first.slot as first_slot",
        )
    )
