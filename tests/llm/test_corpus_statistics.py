"""Periodic runs, filter audits and the language model against brute-force versions on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import max_entropy
from millrace.llm.filter_audit import audit_filters, lehmer_rank, usual_filters, with_text_checks
from millrace.llm.language_model import score_texts
from millrace.llm.languages import detect_languages, fit_languages
from millrace.llm.periodic_runs import periodic_runs
from millrace.llm.pseudonyms import pseudonymise_text

KINDS = "doc_id long, text string, source string, part string, runs int"  # the last two clash with inner names


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# --- periodic runs ----------------------------------------------------------------------

def runs_by_comparison(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = period
        while i < len(words):
            start = i - period
            while i < len(words) and words[i] == words[i - period]:
                i += 1
            length = i - start
            run = words[start:i]
            smallest = not any(run[p:] == run[:-p] for p in range(1, period))
            if length >= max(6, 4 * period) and smallest:
                found.append((start, length, period))
            i += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_texts():
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one", "a a a a a", "a a a a a a", "x " * 5000, "a b " * 3 + "a b c", "A a A a A a A a"]
    for _ in range(300):
        words = []
        while len(words) < rng.randint(0, 80):
            phrase = rng.choices(["a", "b", "cé", "d"], k=rng.randint(1, 5))
            words += (phrase * 9)[:rng.randint(1, 30)]
        texts.append(rng.choice(["", " ", "\n"]) + rng.choice([" ", "\t\t"]).join(words))
    phrase = [str(rng.random()) for _ in range(2500)]
    return texts + [" ".join(phrase * 5), " ".join(phrase[:50] * 3), "a a a a a a"]


def test_runs_match_comparison_of_all_periods(spark):
    texts = repetitive_texts()
    rows = [(i // 2 if i else None, text, None, "p", 1) for i, text in enumerate(texts)]  # ids repeat, one is NULL
    found = Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed)
                    for r in periodic_runs(spark.createDataFrame(rows, KINDS).repartition(3)).collect())
    expected = Counter()
    for doc_id, text, *_ in rows:
        words = split(text)
        runs = runs_by_comparison(words) if len(words) < 5000 else \
            [(0, len(words), 1 if words[0] == "x" else 2500)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected[doc_id, len(words), tuple(runs), " ".join(w for i, w in enumerate(words) if i not in dropped)] += 1
    assert found == expected


# --- filter audit -----------------------------------------------------------------------

def test_lehmer_rank_is_the_place_in_the_list_of_orders():
    orders = list(permutations(range(5)))
    assert [lehmer_rank(order, 5) for order in orders] == list(range(120))
    assert lehmer_rank((2, 0), 5) == next(i for i, order in enumerate(orders) if order[:2] == (2, 0))


def test_audit_matches_filtering_in_every_order(spark):
    rng = random.Random(8)
    texts = [None, "", "same words " * 150, "SHOUTING " * 40, "a | b"] + [
        " ".join(rng.choices(["a", "b", "C", "#1", *map(str, range(90))], k=rng.choice([5, 150, 260]))) for _ in range(60)]
    texts += texts[:30]
    docs = [(i if i % 17 else None, text, rng.choice(["web", "web", "books", "", None]), "x", 1) for i, text in enumerate(texts)]
    docs += docs[40:44]  # repeated rows
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 95, 2)] + [(2, 1, 1), (None, 1, 1)]

    last = 1 << 63
    first = {}
    for doc_id, text, *_ in docs:
        first[text or ""] = min(first.get(text or "", last), last if doc_id is None else doc_id)
    parts: dict[str, list] = {}
    for doc_id, text, source, *_ in docs:
        words, text = split(text), text or ""
        fails = {name for name, failed in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search(r"[#$%&*|]", text),
            "E": first[text] < (last if doc_id is None else doc_id)}.items() if failed}
        said = [row for row in labels if row[0] == doc_id and doc_id is not None]
        parts.setdefault(source or "", []).append((fails, any(r[1] == 1 for r in said), any(r[2] == 1 for r in said)))
    expected = {}
    for part, rows in parts.items():
        removed_by = Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                removed = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                removed_by[name] += len(removed)
                expected[part, "".join(order), step] = (
                    len(left), len(removed), sum(name in r[0] for r in rows) - len(removed), sum(r[0] == {name} for r in rows),
                    sum(r[1] for r in removed), sum(r[2] for r in removed))
        expected |= {key: (*counts, removed_by[key[1][key[2] - 1]]) for key, counts in expected.items() if key[0] == part}

    checked = with_text_checks(spark.createDataFrame(docs, KINDS),
                               spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = {tuple(row)[:3]: tuple(row)[3:] for row in audit_filters(checked, usual_filters()).collect()}
    assert found == expected


# --- language model ---------------------------------------------------------------------

def chatter(n):
    """Texts of two made-up languages, so that the words before tell much about the next one."""
    rng = random.Random(13)
    words = [[f"{a}{b}{end}" for a in "bdfg" for b in "aeiou"] for end in ("n", "s")]
    return [" ".join(rng.choices(words[i % 2], k=rng.randint(20, 60))) for i in range(n)]


def test_base_scores_and_counts_are_exact_and_the_model_is_better(spark):
    texts = [None, "", "  ", "Never-seen", "BAN ban", *chatter(800)]
    rows = [(i if i % 50 else None, text, None, "p", 1) for i, text in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, KINDS).withColumn("learn", F.col("doc_id") % 5 != 0)
    tokens = [(i, [w.lower() for w in split(text)] + ["\n"]) for i, text, *_ in rows]
    counts = Counter(w for i, words in tokens if i is not None and i % 5 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    expected = Counter(
        (i, len(words), sum(counts[w] > 0 for w in words), total,
         round(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words), 6)) for i, words in tokens)
    found = score_texts(docs).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    held_out = [r for r in found if r.doc_id is None or r.doc_id % 5 == 0]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) * 0.9
    assert all(r.score < 0 for r in found)


def test_chances_of_all_next_words_sum_to_one():
    rng = np.random.default_rng(1)
    prior = max_entropy.Prior.of(np.arange(200, 0, -1.0), rng.random(max_entropy.ENDING_CLASSES))
    weights = max_entropy.Weights.zero()
    weights.classes[:], weights.words[:] = rng.normal(size=weights.classes.shape), rng.normal(size=weights.words.shape)
    outcomes = [(k // max_entropy.WIDTH, k % max_entropy.WIDTH) for k in range(max_entropy.WORD_CLASSES * max_entropy.WIDTH)]
    outcomes += [(k, -1) for k in range(max_entropy.WORD_CLASSES, max_entropy.WIDTH)]
    total = 0.0
    for group, member in outcomes:
        scores = max_entropy.log_probabilities(prior, weights, np.array([5, 7, 9], np.uint64), np.arange(3),
                                               np.array([0, 1, group]), np.array([0, 0, member]))
        total += math.exp(scores[2])
    assert total == pytest.approx(1, abs=1e-4)


# --- languages and pseudonyms -----------------------------------------------------------

def test_language_scores_do_not_depend_on_neighbouring_rows(spark):
    rng = random.Random(4)
    docs = [(i, " ".join(rng.choices(["der", "und", "the", "and", "la", "é", "x"], k=rng.choice([0, 1, 2, 40]))), lang)
            for i, lang in enumerate(["de", "en", "fr"] * 100)]
    kinds = "doc_id long, text string, lang string"
    model = fit_languages(spark.createDataFrame(docs, kinds))
    forward, backward = ({r.doc_id: (r.lang_pred, r.score) for r in detect_languages(spark.createDataFrame(rows, kinds).coalesce(1), model).collect()}
                         for rows in (docs, docs[::-1]))
    assert forward == backward


def test_social_numbers_keep_apart():
    """Made-up numbers over all areas, those next to the unused area 666 included."""
    numbers = [f"{area:03}-{group:02}-{serial:04}" for area in range(1, 900) if area != 666 for group, serial in ((1, 1), (64, 3131), (99, 9999))]
    new = [pseudonymise_text(f"id {number}.", b"k")[0] for number in numbers]
    assert len(set(new)) == len(numbers)
    assert all(re.fullmatch(r"id (?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}\.", text) for text in new)


def test_mail_addresses_and_long_words():
    """Made-up addresses; words of a million characters take about as long as other text of that length."""
    for text, name in [("to .bob@x.org", "bob"), ("ébob.b@x.org", "bob.b"), ("<a+b@x.org>", "a+b")]:
        changed, found = pseudonymise_text(text, b"k")
        assert found == {"mail": 1} and changed.endswith(text[text.index("@"):]) and name not in changed
    start = time.monotonic()
    for text in ("Ab1" * 300_000, "a." * 300_000, "é" * 300_000):
        assert pseudonymise_text(text, b"k") == (text, {})
    assert time.monotonic() - start < 30


# --- empty tables -----------------------------------------------------------------------

def test_empty_tables(spark):
    docs = spark.createDataFrame([], KINDS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert periodic_runs(docs).count() == 0
    assert audit_filters(with_text_checks(docs, labels), usual_filters()).count() == 0
    assert score_texts(docs.withColumn("learn", F.lit(True))).count() == 0


def test_corpus_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string").withColumn("learn", F.lit(False))
    found = {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in score_texts(docs).collect()}
    assert found == {1: (3, 0, 0, 0.0), 2: (1, 0, 0, 0.0)}
