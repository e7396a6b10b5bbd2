"""How likely each text is under a language model learnt from the corpus itself.

Texts are first stored as blocks of a few megabytes: word numbers, with the block's distinct words and how often its
training texts hold them. One shuffle of the distinct words, not of all words, adds up
their counts over the corpus, and the sums return to the blocks. The weights of the model (see
``max_entropy``) are trained in rounds. In a round every task takes gradient steps over its own blocks,
starting from the common weights, and the new weights are averaged, each row by how often a task used it.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm import arrays, max_entropy
from millrace.llm.max_entropy import CLASS_ROWS, SMOOTHING, WIDTH, WORD_CLASSES, WORD_ROWS, Prior, Trainer, Weights
from millrace.llm.tables import stored

BLOCK_BYTES = 4 << 20
ROUNDS = 2
#: Stands for the end of a text; no word can hold it.
END = b"\n"
#: Weights travel in chunks of so many rows, which are averaged in parallel.
_CHUNK_ROWS = 128

_BLOCK = ("block long, doc_ids array<long>, learn array<boolean>, bounds array<int>, tokens binary, "
          "words array<binary>, counts array<int>")
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _encode(batches):
    made = 0
    for rows, data, offsets in arrays.text_slices(batches, BLOCK_BYTES):
        data = arrays.LOWER[data]
        starts, ends, words = arrays.word_spans(data, offsets)
        found, ids = arrays.distinct_spans(data[~arrays.IS_SPACE[data]], ends - starts)
        tokens = np.insert(ids.astype(np.int32), words[1:], len(found))
        bounds = words + np.arange(len(words))
        learn = rows.column(2).to_numpy(zero_copy_only=False).astype(bool)
        counts = np.bincount(tokens[np.repeat(learn, np.diff(bounds))], minlength=len(found) + 1)
        yield pa.RecordBatch.from_arrays([
            pa.array([TaskContext.get().partitionId() << 32 | made]),
            pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.column(0)),
            pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), pa.array(learn)),
            pa.array([bounds.astype(np.int32)]),
            pa.array([pa.compress(tokens.tobytes(), "zstd", asbytes=True)], pa.binary()),
            pa.ListArray.from_arrays(pa.array([0, len(found) + 1], pa.int32()), pa.concat_arrays([found, pa.array([END])])),
            pa.array([counts.astype(np.int32)]),
        ], names=["block", "doc_ids", "learn", "bounds", "tokens", "words", "counts"])
        made += 1


def _corpus_counts(blocks: DataFrame) -> DataFrame:
    """For every distinct word of each block, its ``place`` there and its ``count`` in all training texts.

    ``word`` is set in one of a word's rows only. A word has at most one row in each block, so none is hot.
    """
    entries = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "entry"))
    same = Window.partitionBy("word")
    return entries.select("block", "place", "entry.*").withColumnsRenamed({"words": "word", "counts": "here"}).select(
        "block", "place", F.sum("here").over(same).alias("count"),
        F.when(F.min("block").over(same) == F.col("block"), F.col("word")).alias("word"))


@dataclass
class Frequencies:
    """Counts of training tokens: of all, of the vocabulary of frequent words, and of the others by their ending."""

    tokens: int
    distinct: int
    vocabulary: pa.Array
    prior: Prior
    endings: np.ndarray

    @staticmethod
    def of(counts: DataFrame) -> "Frequencies":
        """Gathers the most frequent words and one row for each pair of last bytes (65,792 at most)."""
        known = counts.filter("word IS NOT NULL AND count > 0").select("word", "count")
        top = known.orderBy(F.desc("count"), "word").limit(WORD_CLASSES * WIDTH).collect()
        sums = known.groupBy(F.expr("substring(word, -2)").alias("ending")).agg(
            F.sum("count").alias("count"), F.count(F.lit(1)).alias("words")).collect()
        endings = np.zeros(max_entropy.ENDING_CLASSES)
        for rows, sign in (((r["ending"], r["count"], r["words"]) for r in sums), 1), (((r["word"][-2:], r["count"], 1) for r in top), -1):
            for ending, count, words in rows:
                group = max_entropy.ending_class(np.array([int.from_bytes(ending, "big")]))[0] - WORD_CLASSES
                endings[group] += sign * (count + SMOOTHING * words)
        return Frequencies(
            sum(r["count"] for r in sums), sum(r["words"] for r in sums), pa.array([bytes(r["word"]) for r in top], pa.binary()),
            Prior.of(np.array([r["count"] for r in top], float), np.maximum(endings, 0)), np.maximum(endings, 0))


class _Block:
    """The tokens of a stored block with all that the model needs to know of them."""

    def __init__(self, words: pa.Array, tokens: bytes, bounds: np.ndarray, vocabulary: pa.Array):
        self.bounds = bounds
        count = int(bounds[-1])
        self.tokens = np.frombuffer(pa.decompress(tokens, 4 * count, "zstd", asbytes=True), np.int32)
        self.since_start = np.arange(count) - np.repeat(bounds[:-1], np.diff(bounds))
        data = pa.concat_arrays([words])  # a copy whose buffers hold these words only
        offsets = np.frombuffer(data.buffers()[1], np.int32)[data.offset:data.offset + len(data) + 1].astype(np.int64)
        letters = np.frombuffer(data.buffers()[2], np.uint8)
        letters, offsets = letters[offsets[0]:offsets[-1]], offsets - offsets[0]
        starts, ends = offsets[:-1], offsets[1:]
        self.hashes = arrays.span_hashes(arrays.prefix_hash(letters), starts, ends)
        before_last = np.where(ends - starts > 1, letters[np.maximum(ends - 2, 0)], 0).astype(np.int64)
        place = pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy()
        self.members = np.where(place >= 0, place % WIDTH, -1)
        self.classes = np.where(place >= 0, place // WIDTH, max_entropy.ending_class(256 * before_last + letters[ends - 1]))


def _blocks(batches, vocabulary: pa.Array):
    for batch in batches:
        for row in range(len(batch)):
            column = {name: batch.column(name)[row] for name in ("words", "tokens", "bounds", "learn")}
            yield _Block(column["words"].values, column["tokens"].as_py(), column["bounds"].values.to_numpy(),
                         vocabulary), column["learn"].values.to_numpy(zero_copy_only=False)


def _train(batches, known, weights):
    trainer = Trainer(known.value.prior, weights.value)
    for block, learn in _blocks(batches, known.value.vocabulary):
        used = np.repeat(learn.astype(bool), np.diff(block.bounds))
        tokens = block.tokens[used]
        trainer.learn(block.hashes[tokens], block.since_start[used], block.classes[tokens], block.members[tokens])
    w = trainer.weights
    rows, uses = np.concatenate([w.classes, w.words]), np.concatenate([w.class_uses, w.word_uses])
    for start in range(0, len(rows), _CHUNK_ROWS):
        part = slice(start, start + _CHUNK_ROWS)
        if uses[part].any():
            yield pa.RecordBatch.from_pylist(
                [{"chunk": start, "rows": pa.compress(rows[part].astype(np.float16).tobytes(), "zstd", asbytes=True),
                  "uses": uses[part].tobytes()}])


def _average(batches):
    """Means of each chunk's rows over all tasks, weighted by use; holds one copy of the weights at most."""
    sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for chunk, rows, uses in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            used = np.frombuffer(uses, np.float32).astype(np.float64)
            total, weight = sums.setdefault(chunk, (np.zeros((len(used), WIDTH)), np.zeros(len(used))))
            found = pa.decompress(rows, 2 * WIDTH * len(used), "zstd", asbytes=True)
            total += np.frombuffer(found, np.float16).reshape(-1, WIDTH) * used[:, None]
            weight += used
    for chunk, (total, weight) in sums.items():
        mean = (total / np.maximum(weight, 1)[:, None]).astype(np.float32)
        yield pa.RecordBatch.from_pylist([{"chunk": chunk, "rows": mean.tobytes(), "uses": (weight > 0).astype(np.float32).tobytes()}])


def train(blocks: DataFrame, frequencies: Frequencies, rounds: int = ROUNDS) -> Weights:
    """Weights after gradient steps over the training texts of all blocks, a share of the blocks in each round."""
    context = blocks.sparkSession.sparkContext
    known, weights = context.broadcast(frequencies), Weights.zero()
    kind = "chunk long, rows binary, uses binary"
    for number in range(rounds):
        share = blocks.filter(F.pmod(F.xxhash64("block"), F.lit(rounds)) == number).select("words", "tokens", "bounds", "learn")
        changed = share.mapInArrow(functools.partial(_train, known=known, weights=context.broadcast(weights)), kind)
        rows = np.concatenate([weights.classes, weights.words])
        for chunk, mean, uses in changed.repartition("chunk").mapInArrow(_average, kind).collect():  # the size of the weights
            used = np.frombuffer(uses, np.float32) > 0
            rows[chunk:chunk + _CHUNK_ROWS][used] = np.frombuffer(mean, np.float32).reshape(-1, WIDTH)[used]
        weights = Weights(rows[:CLASS_ROWS], rows[CLASS_ROWS:], weights.class_uses, weights.word_uses)
    return weights


def _score(texts: pa.Table, counts: pa.Table, known, weights) -> pa.Table:
    f = known.value
    result = []
    for row in texts.to_batches():
        [(block, _)] = _blocks([row], f.vocabulary)
        seen = np.zeros(len(block.hashes))
        seen[counts["place"].to_numpy()] = counts["count"].to_numpy()
        base = np.log(seen + SMOOTHING) - np.log(f.tokens + SMOOTHING * (f.distinct + 1))
        ending = np.maximum(block.classes - WORD_CLASSES, 0)
        in_class = np.where(block.members >= 0, 0, np.log((seen + SMOOTHING) / (f.endings[ending] + SMOOTHING)))
        tokens = block.tokens
        chances = in_class[tokens] + max_entropy.log_probabilities(
            f.prior, weights.value, block.hashes[tokens], block.since_start, block.classes[tokens], block.members[tokens])
        starts = block.bounds[:-1]
        result.append(pa.table({
            "doc_id": row.column("doc_ids")[0].values, "n_tokens": np.diff(block.bounds).astype(np.int64),
            "n_known": np.add.reduceat((seen > 0)[tokens].astype(np.int64), starts),
            "base_score": np.add.reduceat(base[tokens], starts) / np.log(10),
            "score": np.add.reduceat(chances, starts) / np.log(10)}))
    return pa.concat_tables(result)


def score_texts(docs: DataFrame, learn: str = "learn") -> DataFrame:
    """Log-probabilities (base 10) of every whole text, learnt from the rows where ``learn`` is true.

    ``docs`` has an integer ``doc_id``, a ``text`` and the boolean column ``learn`` names; other
    columns are ignored, and rows are treated one by one, so ids may repeat or be NULL. Letters A-Z are
    lowered; tokens are the words between ASCII white space and one end, so a NULL or blank text has one token.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, ``base_score``
    (from each token's own frequency, with ``SMOOTHING``) and ``score``, by the trained model. Without training
    texts every token is unseen.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.col(learn), F.lit(False)).alias("learn"))
    blocks = stored(texts.mapInArrow(_encode, _BLOCK), "text-blocks")
    counts = stored(_corpus_counts(blocks), "corpus-counts")
    frequencies = Frequencies.of(counts)
    weights = train(blocks, frequencies)
    context = docs.sparkSession.sparkContext
    known, weights = context.broadcast(frequencies), context.broadcast(weights)

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        return _score(texts, counts, known, weights)

    both = blocks.drop("counts").groupBy("block").cogroup(counts.select("block", "place", "count").groupBy("block"))
    return both.applyInArrow(score, _SCORES).select(
        "doc_id", "n_tokens", "n_known", F.lit(frequencies.tokens).cast("long").alias("train_tokens"), "base_score", "score")
