"""The corpus operators applied to a folder of tables, each ``(spark, folder)`` to its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.digests import piece_checksums, round_trip_digests
from millrace.llm.filter_audit import audit_filters, usual_filters, with_text_checks
from millrace.llm.language_model import score_texts
from millrace.llm.languages import detect_languages, fit_languages
from millrace.llm.near_duplicates import near_duplicates
from millrace.llm.packing import pack_documents
from millrace.llm.pseudonyms import pseudonymise
from millrace.llm.quality_classifier import fit_quality, score_quality
from millrace.llm.quality_rules import apply_quality_rules
from millrace.llm.repeated_passages import remove_repeated_passages
from millrace.llm.samples import held_out

#: Pseudonyms of one corpus are made with this key unless MILLRACE_PSEUDONYM_KEY names another.
_DEFAULT_KEY = "millrace corpus"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key() -> bytes:
    return os.environ.get("MILLRACE_PSEUDONYM_KEY", _DEFAULT_KEY).encode()


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(documents(spark, folder), width=3, percent=85)


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every text's token ids and of what they decode to."""
    return round_trip_digests(documents(spark, folder), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def filter_by_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules for all documents, with those labelled good as the trusted ones."""
    return apply_quality_rules(documents(spark, folder), labels(spark, folder).filter("quality = 1"))


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents; a third of the labels is held out from training."""
    docs = documents(spark, folder)
    weights = fit_quality(docs, labels(spark, folder).filter(~held_out()))
    return score_quality(docs, weights).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents; a third of the known languages is held out from training."""
    docs = documents(spark, folder)
    found = detect_languages(docs, fit_languages(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "shares")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, with checksums of the ids."""
    return piece_checksums(pack_documents(documents(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken")))


def replace_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """All texts with pseudonyms for personal data."""
    return pseudonymise(documents(spark, folder), pseudonym_key())


def remove_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that stand earlier in the corpus, as digests."""
    done = remove_repeated_passages(documents(spark, folder))
    return done.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def audit_usual_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five usual filters remove from each source, in every order of applying them."""
    return audit_filters(with_text_checks(documents(spark, folder), labels(spark, folder)), usual_filters())


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all texts; a tenth of them, by the CRC-32 of the id, is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    scored = score_texts(documents(spark, folder).withColumn("learn", ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
