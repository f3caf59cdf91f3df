"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before kept and returns a table of
the same columns; the last returns tokens.  Every result is written to the shared folder and read
back, so a lost executor repeats part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.llm import bpe, jaccard_join, language_id, mixing, secret_scan
from quayside.llm.queries import tokenizer_model
from quayside.llm.texts import store
from quayside.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach."""
    held_out = language_id.held_out()
    profiles = language_id.fit_profiles(docs.where(~held_out))
    return language_id.keep_known_languages(docs, profiles, language_id.fit_least_scores(docs.where(held_out), profiles))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.keep_one_of_each(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in texts."""
    return secret_scan.redact_secrets(docs)


def source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their shares."""
    return mixing.take_copies(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode texts to token ids, with the text they decode to."""
    return bpe.encode_documents(docs, tokenizer_model())


STAGES = [
    ("language id", known_languages),
    ("n-gram Jaccard join", near_duplicates),
    ("secret scan", secrets),
    ("source mix", source_weights),
    ("BPE", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
