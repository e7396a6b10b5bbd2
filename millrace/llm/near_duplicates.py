"""Near-duplicate documents: MinHash signatures joined through an inverted index.

Two documents are linked if the Jaccard similarity of their sets of word shingles reaches a
threshold. Every coordinate of a document's signature agrees with a linked document's with a
probability equal to that similarity, so linked documents agree in many coordinates. Each
document is posted under its (coordinate, value) pairs:

* A pair that only one document holds can't be a match; a document left with too few others has
  no partner at all (skipping).
* A pair of documents with ``t`` matches must share one of the rarest ``m - t + 1`` of the ``m``
  remaining pairs of each, so only these are joined (prefix).
* Matches are then counted over the whole signatures, and links confirmed on the full sets.

Documents with the same set are one node from the start. Groups of near copies would give a
quadratic number of pairs; so each posting list is first linked to its smallest document only.
What that leaves outside the largest component of a list is then compared with the list: short
lists by joining them, long ones block by block inside the tasks, which return at most one link
from a document to a component. No link is given up, and no task holds more than two blocks.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.components import component_roots
from millrace.llm.tables import stored

COORDINATES = 32
#: Posting lists with more documents than this are compared in blocks.
SHORT_LIST = 32
BLOCK = 1024
#: Share of linked pairs that may miss the match threshold, at the similarity threshold itself.
MISSED = 1e-6

_SALTS = arrays.mix(np.arange(1001, 1001 + COORDINATES, dtype=np.uint64)) | np.uint64(1)


def match_threshold(percent: int, coordinates: int = COORDINATES) -> int:
    """The most matches that a pair at the similarity threshold reaches in all but MISSED of the cases."""
    share, below = percent / 100, 0.0
    for matches in range(coordinates + 1):
        below += math.comb(coordinates, matches) * share**matches * (1 - share) ** (coordinates - matches)
        if below > MISSED:
            return max(1, matches)
    return coordinates


def _shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text end to end, and the bounds of each text's part."""
    starts, ends, words = arrays.word_spans(data, offsets)
    hashes = arrays.span_hashes(arrays.prefix_hash(arrays.LOWER[data]), starts, ends)
    counts = np.diff(words)
    shingles = np.maximum(counts - width + 1, (counts > 0).astype(np.int64))
    bounds = np.concatenate([[0], np.cumsum(shingles)])
    first = np.repeat(words[:-1] - bounds[:-1], shingles) + np.arange(bounds[-1])
    used = np.repeat(np.minimum(counts, width), shingles)
    values = np.zeros(bounds[-1], np.uint64)
    for i in range(width):
        inside = used > i
        values[inside] = arrays.mix(values[inside] * np.uint64(0x100000001B3) + hashes[first[inside] + i])
    keep = np.ones(len(values), bool)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        part = values[a:b]
        part.sort()
        keep[a + 1:b] = part[1:] != part[:-1]
    sizes = np.concatenate([[0], np.cumsum(keep)])
    return values[keep], sizes[bounds]


@arrays.frees_memory
def _sketch(batches, width: int):
    for rows, data, offsets in arrays.text_slices(batches):
        values, bounds = _shingle_sets(data, offsets, width)
        signature = np.empty((len(rows), COORDINATES), np.int32)
        for i, salt in enumerate(_SALTS):
            lowest = arrays.grouped(np.minimum, values * salt, bounds, 0)
            signature[:, i] = (lowest >> np.uint64(32)).astype(np.uint32).view(np.int32)
        digests = [arrays.grouped(np.add, arrays.mix(values ^ np.uint64(k)), bounds, 0).view(np.int64) for k in (7, 77)]
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array(np.diff(bounds)), pa.array(digests[0]), pa.array(digests[1]),
             pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * COORDINATES, signature.ravel())],
            names=["doc_id", "n_shingles", "digest_a", "digest_b", "signature"],
        )


@arrays.frees_memory
def _full_sets(batches, width: int):
    for rows, data, offsets in arrays.text_slices(batches):
        values, bounds = _shingle_sets(data, offsets, width)
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), pa.ListArray.from_arrays(bounds.astype(np.int32), values.view(np.int64))],
            names=["node", "shingles"],
        )


def _matches(a: str, b: str):
    same = [(F.col(a)[i] == F.col(b)[i]).cast("int") for i in range(COORDINATES)]
    return functools.reduce(lambda x, y: x + y, same)


def _side(table: DataFrame, key: str, value: str, suffix: str) -> DataFrame:
    return table.select(F.col(key).alias(suffix), F.col(value).alias(f"{value}_{suffix}"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    both = pairs.join(_side(sets, "node", "shingles", "a"), "a").join(_side(sets, "node", "shingles", "b"), "b")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    sizes = F.size("shingles_a") + F.size("shingles_b")
    return both.filter(100 * shared >= percent * (sizes - shared)).select("a", "b")


def _links_between_blocks(rows: pa.Table, percent: int) -> pa.Table:
    """One link from each left document to each component on the right that it is similar to."""
    node, root = rows["node"].to_numpy(), rows["root"].to_numpy()
    left = rows["left"].to_numpy()
    shingles = rows["shingles"].combine_chunks()
    sizes = np.diff(shingles.offsets.to_numpy())
    owner = np.repeat(np.arange(len(node)), sizes)
    _, column, holders = np.unique(shingles.flatten().to_numpy(), return_inverse=True, return_counts=True)
    number = np.cumsum(holders > 1) - 1
    common = holders[column] > 1  # a shingle of one document adds to no intersection
    owner, column = owner[common], number[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    a, b = np.flatnonzero(left), np.flatnonzero(~left)
    shared = np.zeros((len(a), len(b)), np.float32)
    width = 4096
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        i, j = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(node), width), np.float32)
        held[owner[i:j], column[i:j] - start] = 1
        shared += held[a] @ held[b].T
    union = sizes[a][:, None] + sizes[b][None, :] - shared
    linked = (100 * shared >= percent * union) & (root[a][:, None] != root[b][None, :])
    i, j = np.nonzero(linked)
    _, one = np.unique(np.stack([a[i], root[b[j]]]), axis=1, return_index=True)
    return pa.table({"a": node[a[i[one]]], "b": node[b[j[one]]]})


def _links_in_long_lists(rest: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of the documents ``rest`` of long posting lists to all ``members`` of these lists."""
    count = rest.groupBy("posting").agg(F.count("*").alias("rest"), F.any_value("size").alias("size"))
    count = count.withColumns({"blocks": F.ceil(F.col("size") / BLOCK), "rest_blocks": F.ceil(F.col("rest") / BLOCK)})
    own = rest.select("posting", "node", "root").join(count, "posting").select(
        "posting", "node", "root", F.lit(True).alias("left"),
        F.pmod(F.xxhash64("node"), F.col("rest_blocks")).cast("int").alias("i"),
        F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)).alias("j"))
    every = members.select("posting", "node", "root").join(count, "posting").select(
        "posting", "node", "root", F.lit(False).alias("left"),
        F.explode(F.sequence(F.lit(0), F.col("rest_blocks").cast("int") - 1)).alias("i"), F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("j"))

    def compare(rows: pa.Table) -> pa.Table:
        return _links_between_blocks(rows, percent)

    return own.union(every).join(sets, "node").groupBy("posting", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups the documents that are linked, directly or over others, by near-equal texts.

    ``docs`` has an integer ``doc_id`` (unique) and a ``text``; other columns are ignored. Words
    are separated by white space and compared with A-Z in lower case; a shingle is ``width``
    consecutive words, or all words of a text that has fewer. Two documents are linked if their
    sets share at least ``percent`` hundredths of their union.

    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its set), ``component_id``
    (the smallest doc_id of its group) and ``kept`` (whether it is that document). A NULL or blank
    text has no shingles and is a group of its own. An empty table gives an empty result.
    """
    least = match_threshold(percent)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(texts.mapInArrow(
        functools.partial(_sketch, width=width),
        "doc_id long, n_shingles long, digest_a long, digest_b long, signature array<int>"), "sketches")
    same_set = ["n_shingles", "digest_a", "digest_b"]
    classes = stored(sketches.filter("n_shingles > 0").groupBy(*same_set).agg(
        F.min("doc_id").alias("node"), F.any_value("signature").alias("signature")), "classes")

    postings = classes.select("node", F.posexplode("signature")).select(
        "node", (F.shiftleft(F.col("pos").cast("long"), 32) + F.col("col").cast("long")).alias("posting"))
    held = postings.groupBy("posting").agg(F.count("*").alias("holders")).filter("holders > 1")
    rarest = F.sort_array(F.collect_list(F.struct("holders", "posting")))
    prefixes = stored(
        postings.join(held, "posting").groupBy("node").agg(rarest.alias("rarest"))
        .filter(F.size("rarest") >= least)
        .select("node", F.explode(F.slice("rarest", 1, F.size("rarest") - least + 1)).alias("entry"))
        .select("node", "entry.posting").join(classes.select("node", "signature"), "node"), "postings")
    sets = stored(
        texts.join(prefixes.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
        .mapInArrow(functools.partial(_full_sets, width=width), "node long, shingles array<long>"), "shingles")

    hubs = prefixes.groupBy("posting").agg(F.min("node").alias("a"))
    spokes = prefixes.join(hubs, "posting").filter(F.col("node") > F.col("a")).select(
        "a", F.col("node").alias("b")).distinct()
    signatures = prefixes.select("node", "signature").dropDuplicates(["node"])
    spokes = (
        spokes.join(_side(signatures, "node", "signature", "a"), "a")
        .join(_side(signatures, "node", "signature", "b"), "b")
        .filter(_matches("signature_a", "signature_b") >= least).select("a", "b")
    )
    roots = component_roots(_confirmed(spokes, sets, percent))

    members = stored(prefixes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "members")
    lists = members.groupBy("posting", "root").agg(F.count("*").alias("size")).groupBy("posting").agg(
        F.max_by("root", F.struct("size", "root")).alias("largest"), F.sum("size").alias("size"),
        F.count("*").alias("roots")).filter("roots > 1")
    rest = stored(members.join(lists, "posting").filter("root != largest"), "rest")
    others = members.select(
        "posting", F.col("node").alias("b"), F.col("root").alias("root_b"), F.col("signature").alias("signature_b"))
    pairs = rest.filter(F.col("size") <= SHORT_LIST).join(others, "posting").filter(
        (F.col("root") != F.col("root_b")) & ((F.col("root_b") == F.col("largest")) | (F.col("node") < F.col("b")))
        & (_matches("signature", "signature_b") >= least)
    ).select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct()
    links = _confirmed(pairs, sets, percent).union(
        _links_in_long_lists(rest.filter(F.col("size") > SHORT_LIST), members, sets, percent))
    roots = component_roots(links.union(roots.select("root", "node")))

    nodes = classes.join(roots, "node", "left").select(*same_set, F.coalesce("root", "node").alias("component_id"))
    return sketches.select("doc_id", *same_set).join(nodes, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"))
