"""Corpus jobs over a data folder: each runs one operator on a whole table and returns digests of its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import bpe, fingerprints, jaccard_join, language_id, language_model, mixing, quality, secret_scan, substring_dedup, toxicity, url_filter
from quayside.sources.tables import read_table


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")


def remainder(key: str, divisor: int) -> Column:
    """Which of ``divisor`` parts a row belongs to: the CRC-32 of its key as text, modulo ``divisor``."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % divisor


def tokenizer_model(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Content of a tokenizer file in ``folder`` (by default the one that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and SHA-256 of its token ids and of their decoded text."""
    return bpe.encode_documents(_documents(spark, folder), tokenizer_model()).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether its quality suffices."""
    docs = _documents(spark, folder)
    return quality.judge_quality(docs, quality.fit_quality(docs, read_table(spark, folder, "labels")))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a seventh of the documents is held out from learning."""
    return language_model.score_texts(_documents(spark, folder), remainder("doc_id", 7) == 2)


def unrepeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that no earlier document has in a passage of 50 words."""
    return substring_dedup.remove_repeated_passages(_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's address."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = _documents(spark, folder)
    held_out = remainder("doc_id", 4) == 2
    profiles = language_id.fit_profiles(docs.where(~held_out))
    return language_id.identify_languages(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of secrets in every document."""
    found = secret_scan.scan_secrets(_documents(spark, folder))
    fixed = F.filter("spans", lambda s: s.kind != "guess")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(fixed), 256).alias("base_sha256"), joined("spans").alias("spans")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, and how alike it is to that and to the next document."""
    return fingerprints.compare_with_edits(_documents(spark, folder)).select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word shingles."""
    return jaccard_join.group_alike(_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    mixed = mixing.mix_sources(_documents(spark, folder))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document and where it lies; a fifth of the documents is held out from learning."""
    docs = _documents(spark, folder)
    held_out = remainder("doc_id", 5) == 0
    field = toxicity.fit_toxicity(docs.where(~held_out), read_table(spark, folder, "labels").where(~held_out))
    found = toxicity.score_toxicity(docs, field)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
