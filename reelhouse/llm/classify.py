"""Shared parts of the text classifiers: the labelled sample, term lists, calibration.

A classifier is fitted in one task on a sample with a stated bound, since a
linear or factorised model stops improving long before a corpus-sized label
table is used up.  Scoring covers every whole text and runs as a column
expression, so it needs no shuffle.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.tokens import text_groups

# Hashed terms are numbered below 2 ** TERM_BITS.
TERM_BITS = 18
# Rows of labelled text that a fit uses at most, chosen by a hash of the id.
MAX_TRAINING_ROWS = 20_000


@dataclass(frozen=True)
class TermLists:
    """Term numbers of many texts; text i has ``terms[ends[i]:ends[i + 1]]``."""

    terms: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.ends)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum one value (or row of values) per term over each text."""
        total = np.zeros((len(values) + 1, *values.shape[1:]))
        np.cumsum(values, axis=0, out=total[1:])
        return total[self.ends[1:]] - total[self.ends[:-1]]

    def take(self, rows: np.ndarray) -> TermLists:
        counts = self.counts[rows]
        ends = np.append(0, np.cumsum(counts))
        at = np.arange(ends[-1]) + np.repeat(self.ends[rows] - ends[:-1], counts)
        return TermLists(self.terms[at], ends)


TermFinder = Callable[[np.ndarray, np.ndarray], TermLists]


def term_lists(text: np.ndarray, hashes: np.ndarray, n_texts: int) -> TermLists:
    """Each text's distinct term numbers, from (text, hash) pairs."""
    keys = (text.astype(np.int64) << TERM_BITS) | (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64)
    keys.sort()
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    ends = np.searchsorted(keys, np.arange(n_texts + 1, dtype=np.int64) << TERM_BITS)
    return TermLists((keys & ((1 << TERM_BITS) - 1)).astype(np.int32), ends)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (logistic fit by Newton steps).

    The slope is drawn towards 1 a little, so one-sided labels still give finite values.
    """
    slope, offset = 1.0, 0.0
    for _ in range(100):
        p = sigmoid(slope * margins + offset)
        w = p * (1 - p)
        gradient = np.array([((p - labels) * margins).sum() + 0.01 * (slope - 1),
                             (p - labels).sum() + 0.01 * offset])
        curve = np.array([[(w * margins**2).sum() + 0.01, (w * margins).sum()],
                          [(w * margins).sum(), w.sum() + 0.01]])
        step = np.linalg.solve(curve, gradient)
        step *= min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
        slope, offset = slope - step[0], offset - step[1]
        if np.abs(step).max() < 1e-7:
            break
    return float(max(slope, 0.0)), float(offset)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, id_col: str,
                    text_col: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled texts as (_id, _text, _label), the same on every run.

    Labels without an id or a value are left out; of repeated ids the largest
    label and text count.  The chosen labels are few, so they are broadcast.
    """
    chosen = (
        labels.select(F.col(id_col).alias("_id"), F.col(label).cast("double").alias("_label"))
        .dropna().groupBy("_id").agg(F.max("_label").alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id").limit(max_rows)
    )
    texts = documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    return (texts.join(F.broadcast(chosen), "_id").groupBy("_id")
            .agg(F.max("_text").alias("_text"), F.max("_label").alias("_label")))


def fit_on_sample(sample: DataFrame, find_terms: TermFinder,
                  fit: Callable[[TermLists, np.ndarray], dict]) -> dict:
    """Find terms in parallel, then fit in one task; returns the fitted parameters."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, ends in text_groups(batch.column("_text")):
                lists = find_terms(data, ends)
                blobs = [lists.terms[a:b].tobytes() for a, b in zip(lists.ends, lists.ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_id").slice(first, end - first).cast(pa.string()),
                     batch.column("_label").slice(first, end - first), pa.array(blobs, pa.binary())],
                    ["_id", "_label", "_terms"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches)) if batches else None
        blobs = rows["_terms"].to_pylist() if rows else []
        ends = np.append(0, np.cumsum([len(b) // 4 for b in blobs])).astype(np.int64)
        model = fit(TermLists(np.frombuffer(b"".join(blobs), np.int32), ends), rows["_label"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    found = sample.select(F.col("_id").cast("string"), "_text", "_label").mapInArrow(
        terms, "_id string, _label double, _terms binary")
    # A row without text, so that the fit also runs when there are no labels at all.
    none = sample.sparkSession.createDataFrame([("", None, b"")], "_id string, _label double, _terms binary")
    rows = found.unionByName(none).repartition(1).sortWithinPartitions(F.xxhash64("_id"), "_id")
    return pickle.loads(rows.mapInArrow(fitted, "model binary").first().model)


def score_column(text: str | Column, find_terms: TermFinder, margins: Callable[[TermLists], np.ndarray],
                 slope: float, offset: float) -> Column:
    """Calibrated probability of label 1 for each whole text; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [sigmoid(slope * margins(find_terms(data, ends)) + offset)
                 for _, _, data, ends in text_groups(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return score(text)
