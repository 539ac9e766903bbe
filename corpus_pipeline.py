"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
Every stage except the last preserves its input columns, regardless of their names. Empty
input produces empty output, and no stage truncates text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelane.llm import bpe, corpus, language, quality
from carelane.llm.columns import restore_columns, row_hash, stash_columns, word_count
from carelane.llm.mixing import cycling_weights, mix_sources
from carelane.llm.simhash import drop_near_duplicates
from carelane.llm.vocabulary import load_vocabulary
from carelane.session import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop rows scoring below 0.3.

    Null text is scored as empty and duplicates score the same. Without labels, all rows are kept.
    """
    labels = corpus.read_table(spark, sf_dir, "labels").filter(
        ~corpus.QUALITY_HOLD_OUT.holds()
    )
    model = quality.fit_quality_model(
        corpus.read_table(spark, sf_dir, "documents"), labels
    )
    return docs.filter(quality.quality_score("text", model) >= quality.MIN_SCORE)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep rows classified as one of the input's languages with a probability of at least 0.5.

    Null texts and texts without letters are dropped. If no language is learnt, all rows are kept.
    A row's own ``lang``, null or not, is not a scoring feature, and duplicates score the same.
    """
    model = language.fit_language_model(docs.filter(~corpus.LANGUAGE_HOLD_OUT.holds()))
    if not model.languages:
        return docs
    return docs.filter(
        language.predict_language("text", model)["score"] >= MIN_LANGUAGE_SCORE
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the lowest id (nulls last).

    Exact duplicates collapse to one row, and all null and blank texts form a single group.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so that word counts follow the source weights.

    Rows are returned in shuffled order. Null counts as a source; texts with no words are dropped.
    """
    sized_df = stash_columns(
        docs, source="source", size=word_count("text"), content=row_hash("*")
    )
    weights = cycling_weights(*corpus.SOURCE_WEIGHTS)
    mix = mix_sources(
        sized_df, weights, size="size", identity="content", max_epochs=corpus.MAX_EPOCHS
    )
    return restore_columns(mix.rows, docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each row's token ids, token count, and digests of the ids and the decoded text.

    Null text yields no tokens. The new columns overwrite existing columns with the same names.
    """
    return bpe.with_tokens(docs, load_vocabulary())


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mix", mix_to_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materialising intermediate results as Parquet."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    for name, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
