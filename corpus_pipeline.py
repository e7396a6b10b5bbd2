"""Turns a table of raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a table, which is written as Parquet and read
again as the next one's ``docs``. All stages but the last return the columns of ``documents``:
``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``, and ``row_id``, a number of the row. Later
stages tell rows apart by it, as a ``doc_id`` may be NULL or stand in the table more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import queries as corpus
from millrace.llm.near_duplicates import near_duplicates
from millrace.llm.packing import pack_documents
from millrace.llm.pseudonyms import pseudonymise
from millrace.llm.quality_classifier import fit_quality, keep_good
from millrace.llm.repeated_passages import remove_repeated_passages, shortened_texts
from millrace.llm.tables import stored


#: Any character but white space.
_IN_WORDS = r"[^\x20\x09-\x0D]"


def _numbered(docs: DataFrame) -> DataFrame:
    """Adds ``row_id``, which is unique and grows with ``doc_id``; rows without one come last.

    The rows are stored first, so what made them runs once and only narrow rows are sorted.
    """
    kept = stored(docs.withColumn("_place", F.monotonically_increasing_id()), "kept")
    # The last two keys spread rows without an id, and copies, over the tasks.
    ordered = kept.select("_place", "doc_id", F.xxhash64("text").alias("copy")).orderBy(
        F.asc_nulls_last("doc_id"), "copy", "_place")
    numbers = ordered.select("_place", F.monotonically_increasing_id().alias("row_id"))
    return kept.join(numbers, "_place").drop("_place")


def _with_row_ids(docs: DataFrame) -> DataFrame:
    return docs if "row_id" in docs.columns else stored(_numbered(docs), "numbered")


def _by_row(docs: DataFrame) -> DataFrame:
    """The texts with ``row_id`` as their ``doc_id``, and ``given_id``, the one they came with."""
    return docs.select(F.col("row_id").alias("doc_id"), "text", F.col("doc_id").alias("given_id"))


def _with_text(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``docs`` with the ``text`` of ``texts``, whose ``doc_id`` is the ``row_id``, and its length.

    Rows without a text there stay as they are.
    """
    new = texts.select(F.col("doc_id").alias("row_id"), F.col("text").alias("new_text"))
    return docs.join(new, "row_id", "left").withColumns({
        "text": F.coalesce("new_text", "text"),
        "n_chars": F.coalesce(F.length("new_text").cast("long"), "n_chars")}).select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier, fitted on all labels, rejects."""
    return _numbered(keep_good(docs, fit_quality(docs, corpus.labels(spark, folder))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Documents without words are no duplicates of each other, unless they also have the same id and text.
    """
    docs = _with_row_ids(docs)
    kept = near_duplicates(_by_row(docs)).filter("kept and n_shingles > 0").select(F.col("doc_id").alias("row_id"))
    wordless = docs.filter(~F.coalesce("text", F.lit("")).rlike(_IN_WORDS))
    single = wordless.groupBy("doc_id", "text").agg(F.min("row_id").alias("row_id")).select("row_id")
    return docs.join(kept.union(single), "row_id", "left_semi").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes passages that stand in an earlier document; characters cut in two go too."""
    docs = _with_row_ids(docs)
    return _with_text(docs, shortened_texts(remove_repeated_passages(_by_row(docs))))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Puts pseudonyms in the place of personal data."""
    docs = _with_row_ids(docs)
    return _with_text(docs, pseudonymise(_by_row(docs), corpus.pseudonym_key()))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the texts into training sequences; one row for each piece of a document."""
    packed = pack_documents(_by_row(_with_row_ids(docs)), corpus.tokenizer_file("byte_bpe_50k.tiktoken"), also=["given_id"])
    return packed.withColumnsRenamed({"doc_id": "row_id", "given_id": "doc_id"})


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("personal_data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` in ``folder``."""
    docs = corpus.documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
