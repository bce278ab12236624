"""Toxicity scores from a factorization machine over hashed terms.

The model adds a weight per term and, for every pair of terms in a text, the product of their
latent vectors. It can thus learn that two terms matter together and not alone. It is
fitted on a bounded sample of labelled texts; scoring reads every text whole, in one pass
without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phreatic.llm.rows import carried, unpacked
from phreatic.llm.words import hash_words
from phreatic.sources.tables import table_path

#: Labelled texts used for fitting, at most; they are the ones with the smallest key hashes.
TRAINING_ROWS = 20_000
BUCKETS = 1 << 20
HELD_OUT_FOLD, FOLDS = 0, 5
#: Texts that must have a term, or a pair of terms, before it can count.
LEAST_TEXTS = 5


@dataclass(frozen=True)
class Machine:
    """``positions`` maps a term's bucket to its row in the weights, or to -1."""

    positions: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def text_terms(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Text index and bucket of each distinct term, and the number of texts, slice by slice.

    Terms are runs of letters and digits in lower case.
    """
    for words in hash_words(column, lower=True, punctuation=False):
        keys = np.unique(words.owners() * BUCKETS + (words.hashes % np.uint64(BUCKETS)).astype(np.int64))
        yield keys // BUCKETS, keys % BUCKETS, len(words)


def margins(machine: Machine, owners: np.ndarray, buckets: np.ndarray, texts: int) -> np.ndarray:
    """Log-odds of each text from its distinct terms."""
    at = machine.positions[buckets]
    owners, at = owners[at >= 0], at[at >= 0]
    total = machine.bias + np.bincount(owners, machine.weights[at], texts)
    for factor in machine.factors.T:
        sums = np.bincount(owners, factor[at], texts)
        total += 0.5 * (sums**2 - np.bincount(owners, factor[at] ** 2, texts))
    return total


def _surprising(hits: np.ndarray, found: np.ndarray, prior: float) -> np.ndarray:
    """How far hits deviate from chance, or 0 where so many trials reach that by chance."""
    deviation = np.abs(hits - found * prior) / np.sqrt(np.maximum(found, 1) * prior * (1 - prior))
    often = found >= LEAST_TEXTS
    return np.where(often & (deviation > np.sqrt(2 * np.log(max(often.sum(), 2)))), deviation, 0)


def _presence(owners: np.ndarray, buckets: np.ndarray, texts: int, chosen: np.ndarray) -> np.ndarray:
    """Which text (row) has which chosen term (column)."""
    columns = np.full(BUCKETS, -1, dtype=np.int32)
    columns[chosen] = np.arange(len(chosen))
    used = columns[buckets] >= 0
    present = np.zeros((texts, len(chosen)), dtype=np.float32)
    present[owners[used], columns[buckets[used]]] = 1
    return present


def choose_terms(owners: np.ndarray, buckets: np.ndarray, labels: np.ndarray, terms: int) -> np.ndarray:
    """Buckets of the terms that tell most about the label, alone or in a pair with another term.

    Pairs are looked for among the terms that most positive texts have.
    """
    prior = (labels.sum() + 0.5) / (len(labels) + 1)
    found = np.bincount(buckets, minlength=BUCKETS)
    hits = np.bincount(buckets, labels[owners], minlength=BUCKETS)
    strength = _surprising(hits, found, prior)
    common = np.argsort(-hits, kind="stable")[:terms]
    common = common[hits[common] >= LEAST_TEXTS]
    present = _presence(owners, buckets, len(labels), common)
    pair_hits = present[labels > 0].T @ present[labels > 0]
    pairs = np.triu(_surprising(pair_hits, present.T @ present, prior), 1)
    # A pair counts where it says more than either of its terms.
    pairs[pairs <= 1.5 * np.maximum(strength[common][:, None], strength[common])] = 0
    strength[common] = np.maximum(strength[common], np.maximum(pairs, pairs.T).max(axis=1, initial=0))
    chosen = np.argsort(-strength, kind="stable")[:terms]
    return np.sort(chosen[strength[chosen] > 0])


def fit_machine(
    owners: np.ndarray,
    buckets: np.ndarray,
    labels: np.ndarray,
    terms: int = 512,
    factors: int = 4,
    epochs: int = 60,
    penalty: float = 1e-4,
    seed: int = 7,
) -> Machine:
    """Fit on distinct (text, bucket) pairs, with the terms that ``choose_terms`` finds."""
    positive, count = labels.sum(), len(labels)
    prior = (positive + 0.5) / (count + 1)
    bias = float(np.log(prior / (1 - prior)))
    chosen = choose_terms(owners, buckets, labels, terms)
    positions = np.full(BUCKETS, -1, dtype=np.int32)
    positions[chosen] = np.arange(len(chosen))
    if not len(chosen) or not 0 < positive < count:
        return Machine(positions, bias, np.zeros(len(chosen)), np.zeros((len(chosen), factors)))
    present = _presence(owners, buckets, count, chosen)
    random = np.random.default_rng(seed)
    state = [np.array([bias]), np.zeros(len(chosen)), random.normal(0, 0.05, (len(chosen), factors))]
    first, second, step = [np.zeros_like(p) for p in state], [np.zeros_like(p) for p in state], 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(count), max(1, count // 256)):
            x = present[rows]
            sums = x @ state[2]
            squares = x @ state[2] ** 2
            margin = state[0] + x @ state[1] + 0.5 * (sums**2 - squares).sum(axis=1)
            error = (1 / (1 + np.exp(-margin)) - labels[rows]) / len(rows)
            slopes = [
                np.array([error.sum()]),
                x.T @ error + penalty * state[1],
                x.T @ (error[:, None] * sums) - (x.T @ error)[:, None] * state[2] + penalty * state[2],
            ]
            step += 1
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.99 * second[i] + 0.01 * slope**2
                state[i] = state[i] - 0.02 * (first[i] / (1 - 0.9**step)) / (
                    np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8
                )
    return Machine(positions, float(state[0][0]), state[1], state[2])


def learn(documents: DataFrame, labels: DataFrame, label: str, training_rows: int = TRAINING_ROWS) -> Machine:
    """Fit on at most ``training_rows`` labelled documents.

    Rows without a key or label are left out; of a key that is labelled twice, the higher
    label counts. No labels at all give a machine that scores every text 0.5.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(training_rows)
    )

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for owners, buckets, texts in text_terms(batch.column("text")):
                offsets = np.searchsorted(owners, np.arange(texts + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(buckets.astype(np.int32)))
                yield pa.record_batch([batch.column("label").slice(first, texts), lists], names=["label", "terms"])
                first += texts

    # The sample's size is bounded by training_rows, so it can be sent to every task.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = texts.select(F.col("label").cast("double"), "text").mapInArrow(terms, "label double, terms array<int>")
    table = rows.toArrow().combine_chunks()
    if not table.num_rows:
        return Machine(np.full(BUCKETS, -1, dtype=np.int32), 0.0, np.zeros(0), np.zeros((0, 1)))
    lists = table.column("terms").combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    owners = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    return fit_machine(owners, lists.flatten().to_numpy(), table.column("label").to_numpy())


def toxicity_scores(documents: DataFrame, machine: Machine) -> DataFrame:
    """Every row of ``documents`` without its text, with ``score`` from 0 to 1.

    A NULL or empty text gets the score of a text without any known term. A caller's column called
    ``score`` is kept, and the result is then ``score_``.
    """
    rows = carried(documents, "text")
    shared = documents.sparkSession.sparkContext.broadcast(machine)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [margins(shared.value, *terms) for terms in text_terms(batch.column("text"))]
            margin = np.concatenate(found) if found else np.zeros(0)
            scores = pa.array(1 / (1 + np.exp(-np.clip(margin, -700, 700))))
            yield pa.record_batch([batch.column("row"), scores], names=["row", "score"])

    schema = T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType())])
    return unpacked(rows.mapInArrow(score, schema))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document, learned without the labels of the held-out fifth."""
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    documents = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(folder, "labels")).where(fold != HELD_OUT_FOLD)
    scored = toxicity_scores(documents, learn(documents, labels, "toxic"))
    return scored.select(
        "doc_id",
        F.coalesce(fold == HELD_OUT_FOLD, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
