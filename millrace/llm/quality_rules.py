"""Quality rules for documents: fixed limits on a text's shape, and its likeness to trusted text.

The likeness is a log-likelihood ratio. Words, and pairs of neighbouring words, are hashed into
buckets; the trusted documents and the whole corpus each give a multinomial over the buckets of either. A
text's score is the sum of how much likelier the trusted multinomials make its words and pairs, divided by
the number of its words. So common words in a senseless order score low. Every document is kept or dropped by the same threshold, without sampling.

Everything runs as column expressions. The counts are combined per task before their shuffle,
and the ratios are one array of fixed size, so scoring needs no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.tables import stored

#: Buckets for words, and as many for pairs.
BUCKETS = 1 << 16
#: Log-likelihood ratio for each word, in nats, from which on a text is kept.
THRESHOLD = -0.15
#: Counts added to every bucket, at the size of the trusted texts. A bucket that is rare in both
#: multinomials so says little, and trusted texts gain little from having been counted themselves.
SMOOTHING = 10.0

_SPACES = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text: what stands between white space (blank, tab, line and page breaks)."""
    return F.filter(F.split(text, _SPACES), lambda w: w != "")


def _with_repeated_words(texts: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words that stand in a window of three found twice or more in ``words``.

    Each step is a column of its own, so the steps after it read it and don't compute it again.
    """
    windows = F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))
    hashed = texts.withColumn("windows", F.when(F.size("words") > 3, windows))
    # Texts without a repeated window, most of them, end here.
    placed = F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    marked = hashed.withColumn("marked", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))
    hits = F.filter("marked", lambda x, k: F.coalesce(
        (k > 0) & (x["w"] == F.get("marked", k - 1)["w"]), F.lit(False)) | F.coalesce(
        x["w"] == F.get("marked", k + 1)["w"], F.lit(False)))
    repeated = F.sort_array(F.transform(hits, lambda x: x["i"]))
    # Each repeated window adds the words up to the next one, three at most.
    covered = F.aggregate(
        repeated, F.struct(F.lit(0).alias("sum"), F.lit(-3).alias("last")),
        lambda a, i: F.struct((a["sum"] + F.least(F.lit(3), i - a["last"])).alias("sum"), i.alias("last")),
        lambda a: a["sum"])
    return marked.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("windows", "marked")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts on which the fixed rules decide, for every row of ``docs`` (``doc_id``, ``text``).

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, the characters out of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line; and
    ``n_repeat_words``, words in three-word windows that the text has twice or more. A NULL
    text has none of anything. The words themselves are returned as ``words``.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    parts = texts.withColumns({"words": words_of(F.col("text")), "lines": lines})
    return _with_repeated_words(parts).select(
        "doc_id", "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words")


def _buckets(words: str) -> Column:
    """Buckets of every word and of every word with the next one; the last word's pair is with the end."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def both(h: Column) -> Column:
        pairs = F.transform(h, lambda own, i: F.pmod(F.xxhash64(own, F.get(h, i + 1)), F.lit(BUCKETS)).cast("int") + BUCKETS)
        return F.concat(F.transform(h, lambda own: F.pmod(own, F.lit(BUCKETS)).cast("int")), pairs)

    # The hashes are bound to a variable, so each word is hashed once.
    return F.get(F.transform(F.array(hashes), both), 0)


def likelihood_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with ``ratios``: by bucket, its log-probability in the trusted texts minus that in all.

    Words and pairs are as many, so either multinomial has half of the counts.

    ``docs`` has ``doc_id`` and ``text``; ``trusted`` names documents of it by ``doc_id``.
    """
    chosen = trusted.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(1).alias("trusted")).distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marked = texts.join(chosen.hint("shuffle_hash"), "doc_id", "left")
    found = marked.select("trusted", words_of(F.col("text")).alias("words")).select(
        "trusted", F.explode(_buckets("words")).alias("bucket"))
    counts = stored(found.groupBy("bucket").agg(F.count("*").alias("corpus"), F.count("trusted").alias("trusted")), "buckets")
    total = counts.agg(*(F.coalesce(F.sum(c) / 2, F.lit(0.0)).alias(c) for c in ("corpus", "trusted"))).first()
    added = {"trusted": SMOOTHING, "corpus": SMOOTHING * max(1, total["corpus"]) / max(1, total["trusted"])}
    share = {c: F.log((F.coalesce(c, F.lit(0)) + added[c]) / (total[c] + added[c] * BUCKETS)) for c in added}
    every = docs.sparkSession.range(2 * BUCKETS).withColumnRenamed("id", "bucket").join(F.broadcast(counts), "bucket", "left")
    ratio = F.struct("bucket", (share["trusted"] - share["corpus"]).alias("ratio"))
    return every.agg(F.sort_array(F.collect_list(ratio)).alias("r")).select(F.col("r.ratio").alias("ratios"))


def apply_quality_rules(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Decides for every document whether it is good enough to keep.

    ``docs`` has an integer ``doc_id`` (unique) and a ``text``, ``trusted`` the ``doc_id`` of the
    documents that show what is wanted; other columns are ignored. A document fails the fixed
    rules (``base_failed``) with fewer than 50 words or with more than half of them in repeated
    three-word windows. ``kept`` is true for the others if ``score``, the log-likelihood ratio
    for each of their words, reaches ``threshold``. Returns ``doc_id``, the counts of ``text_statistics``,
    ``base_failed``, ``score`` (NULL without words) and ``kept``. Without trusted documents every
    score is 0 or close to it, and the threshold keeps all.
    """
    ratios = stored(likelihood_ratios(docs, trusted), "ratios").scalar()
    scored = text_statistics(docs).withColumns({"buckets": _buckets("words"), "ratios": ratios})
    total = F.aggregate("buckets", F.lit(0.0), lambda sum_, b: sum_ + F.get("ratios", b))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return scored.withColumn("score", F.when(F.col("n_words") > 0, total / F.col("n_words"))).withColumn(
        "base_failed", failed).withColumn(
        "kept", ~failed & F.coalesce(F.col("score") >= threshold, F.lit(False))).drop("words", "buckets", "ratios")
