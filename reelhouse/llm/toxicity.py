"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight, every term has a short vector, and each pair of terms in a
text adds the product of their vectors.  So an insult next to the mention of a
group can weigh more than both words on their own.  Terms are whole words and
word beginnings, which catch inflected and compound forms.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame

from reelhouse.llm import classify
from reelhouse.llm.classify import TERM_BITS, TermLists, sigmoid, term_lists
from reelhouse.llm.tokens import ALNUM, words

PREFIX_BYTES = 5
FACTORS = 4
# A hashed term needs this many training texts to carry weight.
MIN_TEXTS = 5
# And it must tell toxic texts from others at least so clearly.
MIN_CHI_SQUARED = 10.0


def find_terms(data: np.ndarray, ends: np.ndarray) -> TermLists:
    w = words(data, ends, ALNUM, prefix_bytes=PREFIX_BYTES)
    hashes = np.concatenate([w.hash, w.prefix ^ np.uint64(1 << 63)])
    return term_lists(np.concatenate([w.text, w.text]), hashes, w.n_texts)


def margins(x: TermLists, bias: float, table: np.ndarray) -> np.ndarray:
    """Log-odds of toxicity: bias, weights (column 0) and pairwise products of vectors.

    Terms count 1 / sqrt(number of terms), which keeps long and short texts alike.
    """
    scale = 1 / np.sqrt(np.maximum(x.counts, 1))
    rows = table[x.terms]
    linear = x.sums(rows) * scale[:, None]
    squares = x.sums(rows[:, 1:] ** 2) * scale[:, None] ** 2
    return bias + linear[:, 0] + 0.5 * (linear[:, 1:] ** 2 - squares).sum(1)


def telling_terms(x: TermLists, labels: np.ndarray) -> np.ndarray:
    """Which terms are in at least ``MIN_TEXTS`` texts and depend on the label beyond chance (chi-squared)."""
    size = 1 << TERM_BITS
    texts = np.bincount(x.terms, minlength=size)
    toxic = np.bincount(x.terms, np.repeat(labels, x.counts), size)
    rate = (labels.sum() + 1) / (len(labels) + 2)
    expected = texts * rate
    spread = texts * rate * (1 - rate) * np.maximum(1 - texts / (len(labels) + 1), 1e-9)
    return (texts >= MIN_TEXTS) & ((toxic - expected) ** 2 >= MIN_CHI_SQUARED * spread)


def fit(x: TermLists, labels: np.ndarray, steps: int = 800, step: float = 0.1, batch: int = 64,
        seed: int = 7) -> dict:
    """Fit by stochastic gradient steps scaled per parameter; a fifth of the texts calibrates.

    The number of steps is fixed, so a small sample is gone through more often.
    """
    known = np.flatnonzero(~np.isnan(labels))
    rng = np.random.default_rng(seed)
    size = 1 << TERM_BITS
    table = np.zeros((size, FACTORS + 1), np.float32)
    table[:, 1:] = rng.normal(0, 0.02, (size, FACTORS))
    rate = (labels[known].sum() + 1) / (len(known) + 2)
    bias = bias_start = float(np.log(rate / (1 - rate)))
    used = telling_terms(x.take(known), labels[known])
    table[~used] = 0
    past, past_bias = np.full_like(table, 0.01), 0.01
    held = rng.random(len(known)) < 0.2
    train, check = known[~held], known[held]
    for _ in range(ceil(steps * batch / len(train)) if len(train) else 0):
        rng.shuffle(train)
        for at in range(0, len(train), batch):
            rows = train[at:at + batch]
            part = x.take(rows)
            error = sigmoid(margins(part, bias, table)) - labels[rows]
            scale = np.repeat(1 / np.sqrt(np.maximum(part.counts, 1)), part.counts).astype(np.float32)
            weight = np.repeat(error, part.counts).astype(np.float32) * scale
            own = table[part.terms]
            total = part.sums(own[:, 1:] * scale[:, None])
            gradient = np.empty_like(own)
            gradient[:, 0] = weight
            gradient[:, 1:] = weight[:, None] * (np.repeat(total, part.counts, axis=0) - own[:, 1:] * scale[:, None])
            terms, place = np.unique(part.terms, return_inverse=True)
            slope = np.stack([np.bincount(place, g, len(terms)) for g in gradient.T], axis=1)
            slope = (slope + 1e-5 * table[terms]) * used[terms, None]
            past[terms] += slope**2
            table[terms] -= step * slope / np.sqrt(past[terms])
            past_bias += error.sum() ** 2
            bias -= step * error.sum() / np.sqrt(past_bias)
    if len(set(labels[check])) < 2:
        check = known
    slope, offset = (classify.calibrate(margins(x.take(check), bias, table), labels[check])
                     if len(check) else (1.0, 0.0))
    return {"bias": float(bias) if len(known) else bias_start, "table": table, "slope": slope, "offset": offset}


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model; ``score`` works on any text column."""

    bias: float
    table: np.ndarray
    slope: float
    offset: float

    def score(self, text: str | Column) -> Column:
        """Probability that the text is toxic, from 0 to 1; null and empty texts get the base rate."""
        bias, table = self.bias, self.table
        return classify.score_column(text, find_terms, lambda x: margins(x, bias, table), self.slope, self.offset)


def train_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id",
                   text_col: str = "text", max_rows: int = classify.MAX_TRAINING_ROWS) -> ToxicityModel:
    """Learn from the labelled documents, at most ``max_rows`` of them.

    Rows whose label or id is null are left out; without any label, every text scores one half.
    """
    sample = classify.labelled_sample(documents, labels, label, id_col, text_col, max_rows)
    return ToxicityModel(**classify.fit_on_sample(sample, find_terms, fit))
