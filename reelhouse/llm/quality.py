"""Text quality from a support vector machine on naive Bayes features.

Each n-gram indicator is scaled by how much more often good than bad texts
hold it (the log ratio of smoothed shares), and a linear hinge-loss model is
fitted on those by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from reelhouse.llm import classify
from reelhouse.llm.classify import TERM_BITS, TermLists, term_lists
from reelhouse.llm.tokens import ALNUM_OR_SIGNS, pair_hash, words

# An n-gram needs this many training texts to carry weight.
MIN_TEXTS = 3
REPEATED = np.uint64(0xA5A5A5A5A5A5A5A5)


def find_terms(data: np.ndarray, ends: np.ndarray) -> TermLists:
    """Single words and runs of signs, case kept, and pairs of neighbours.

    A word that repeats the one before it gives one common term, whatever the word.
    """
    w = words(data, ends, ALNUM_OR_SIGNS, lower=False)
    a, b = w.hash[:-1], w.hash[1:]
    pairs = np.where(a == b, REPEATED, pair_hash(a, b))
    together = w.text[:-1] == w.text[1:]
    return term_lists(np.concatenate([w.text, w.text[1:][together]]),
                      np.concatenate([w.hash, pairs[together]]), w.n_texts)


def margins(x: TermLists, ratio: np.ndarray, weight: np.ndarray, bias: float) -> np.ndarray:
    """Signed distance of each text from the boundary; its features have length 1."""
    length = np.sqrt(np.maximum(x.sums(ratio[x.terms] ** 2), 1e-12))
    return x.sums((ratio * weight)[x.terms]) / length + bias


def fit(x: TermLists, labels: np.ndarray, cost: float = 10.0, epochs: int = 10, seed: int = 7) -> dict:
    """Dual coordinate descent on four fifths of the texts; the rest calibrates the margins."""
    known = np.flatnonzero(~np.isnan(labels))
    rng = np.random.default_rng(seed)
    held = rng.random(len(known)) < 0.2
    train, check = known[~held], known[held]
    size = 1 << TERM_BITS
    part, good = x.take(train), labels[train]
    by_term = np.repeat(good, part.counts)
    in_good, in_bad = (np.bincount(part.terms, v, size) for v in (by_term, 1 - by_term))
    ratio = np.log((in_good + 1) / (in_good + 1).sum()) - np.log((in_bad + 1) / (in_bad + 1).sum())
    ratio[in_good + in_bad < MIN_TEXTS] = 0
    values = ratio[part.terms]
    lengths = np.sqrt(np.maximum(part.sums(values**2), 1e-12))
    values = values / np.repeat(lengths, part.counts)
    curve = part.sums(values**2) + 1
    weight, bias, dual, sign = np.zeros(size), 0.0, np.zeros(len(train)), 2 * good - 1
    for _ in range(epochs):
        largest = 0.0
        for i in rng.permutation(len(train)):
            span = slice(part.ends[i], part.ends[i + 1])
            terms, own = part.terms[span], values[span]
            slope = sign[i] * (weight[terms] @ own + bias) - 1
            new = min(max(dual[i] - slope / curve[i], 0.0), cost)
            change = new - dual[i]
            if change:
                weight[terms] += change * sign[i] * own
                bias += change * sign[i]
                dual[i] = new
                largest = max(largest, abs(change))
        if largest < 1e-3:
            break
    if len(set(labels[check])) < 2:
        check = known
    slope, offset = (classify.calibrate(margins(x.take(check), ratio, weight, bias), labels[check])
                     if len(check) else (1.0, 0.0))
    return {"ratio": ratio.astype(np.float32), "weight": weight.astype(np.float32), "bias": float(bias),
            "slope": slope, "offset": offset}


@dataclass(frozen=True)
class QualityModel:
    """A fitted model; ``score`` works on any text column."""

    ratio: np.ndarray
    weight: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, text: str | Column) -> Column:
        """Probability that the text is good, from 0 to 1; null counts as an empty text."""
        ratio, weight, bias = self.ratio, self.weight, self.bias
        return classify.score_column(text, find_terms, lambda x: margins(x, ratio, weight, bias),
                                     self.slope, self.offset)


def train_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id",
                  text_col: str = "text", max_rows: int = classify.MAX_TRAINING_ROWS) -> QualityModel:
    """Learn from the labelled documents, at most ``max_rows`` of them.

    Rows whose label or id is null are left out; without any label, every text scores one half.
    """
    sample = classify.labelled_sample(documents, labels, label, id_col, text_col, max_rows)
    return QualityModel(**classify.fit_on_sample(sample, find_terms, fit))
