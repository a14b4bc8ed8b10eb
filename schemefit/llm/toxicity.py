"""Toxicity by a chain of linear classifiers.

The categories are predicted one after the other: each model sees a document's words and the
probabilities of the categories before it.  In training those come from models that have not seen
the document, so a later model learns how far earlier ones can be trusted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemefit.llm.batches import map_texts
from schemefit.llm.words import ALPHANUMERIC, find_words, text_slices

#: Labelled documents that the models are fitted to, at most; applying them has no limit.
MAX_TRAINING_ROWS = 10_000
#: A word is a feature if this many training documents contain it.
MIN_DOCUMENTS = 3
FOLDS = 3
STEPS = 80
PENALTY = 1e-3


def distinct_words(texts: pa.Array) -> list[np.ndarray]:
    """The hashes of each text's distinct words, sorted."""
    out = []
    for _, _, data, offsets in text_slices(texts):
        words = find_words(data, offsets, ALPHANUMERIC)
        hashes = words.hashes()
        out += [np.unique(hashes[a:b]) for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist())]
    return out


@dataclass
class Rows:
    """Documents as lists of word indices: ``at[first[i]:first[i + 1]]`` belong to document i."""

    at: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, vocabulary: np.ndarray, documents: list[np.ndarray]) -> Rows:
        words = np.concatenate([*documents, np.zeros(0, np.uint64)])
        at = np.searchsorted(vocabulary, words)
        known = vocabulary[np.minimum(at, len(vocabulary) - 1)] == words if len(vocabulary) else np.zeros(len(words), bool)
        ends = np.cumsum([0, *map(len, documents)])
        return cls(at[known], np.concatenate([[0], np.cumsum(known)])[ends])

    def take(self, chosen: np.ndarray) -> Rows:
        parts = [self.at[self.first[i] : self.first[i + 1]] for i in chosen]
        return Rows(np.concatenate([*parts, np.zeros(0, np.int64)]).astype(np.int64), np.cumsum([0, *map(len, parts)]))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(weights[self.at])])
        return total[self.first[1:]] - total[self.first[:-1]]


def _probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


@dataclass
class LinearModel:
    """Logistic regression on words, earlier categories' log-odds and a constant."""

    words: np.ndarray
    dense: np.ndarray
    cut: float = 0.5

    @classmethod
    def fit(cls, rows: Rows, earlier: np.ndarray, labels: np.ndarray, n_words: int) -> LinearModel:
        """Words are scaled by how unevenly they fall on the two classes, so that the few telling
        ones lead and chance ones hardly count."""
        positive = np.repeat(labels > 0, np.diff(rows.first))
        with_it = np.bincount(rows.at[positive], minlength=n_words) + 0.5
        without = np.bincount(rows.at[~positive], minlength=n_words) + 0.5
        scale = np.log(with_it / (labels.sum() + 1)) - np.log(without / (len(labels) - labels.sum() + 1))
        dense = np.column_stack([earlier, np.ones(len(labels))])
        words, others = np.zeros(n_words), np.zeros(dense.shape[1])
        squares, other_squares = np.full(n_words, 1e-8), np.full(len(others), 1e-8)
        document = np.repeat(np.arange(len(labels)), np.diff(rows.first))
        for _ in range(STEPS):
            error = (_probability(rows.sums(words * scale) + dense @ others) - labels) / len(labels)
            slope = np.bincount(rows.at, error[document], minlength=n_words) * scale + PENALTY * words
            other_slope = dense.T @ error
            squares += slope**2
            other_squares += other_slope**2
            words -= 0.3 * slope / np.sqrt(squares)
            others -= 0.3 * other_slope / np.sqrt(other_squares)
        return cls(words * scale, others)

    def predict(self, rows: Rows, earlier: np.ndarray) -> np.ndarray:
        dense = np.column_stack([earlier, np.ones(len(rows.first) - 1)])
        return _probability(rows.sums(self.words) + dense @ self.dense)


def _log_odds(probability: np.ndarray) -> np.ndarray:
    p = np.clip(probability, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def _best_cut(probability: np.ndarray, labels: np.ndarray) -> float:
    """The probability from which on a positive verdict gives the best F1 score."""
    order = np.argsort(-probability)
    hits = np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + max(1, labels.sum()))
    k = int(np.argmax(f1))
    below = probability[order[k + 1]] if k + 1 < len(order) else 0.0
    return float((probability[order[k]] + below) / 2)


@dataclass
class ClassifierChain:
    categories: Sequence[str]
    vocabulary: np.ndarray
    models: list[LinearModel | None]  # None for a category without positive examples

    @classmethod
    def fit(cls, documents: list[np.ndarray], labels: np.ndarray, categories: Sequence[str]) -> ClassifierChain:
        """``labels`` has one column of 0 and 1 per category, in the order of the chain."""
        words, n = np.unique(np.concatenate([*documents, np.zeros(0, np.uint64)]), return_counts=True)
        vocabulary = words[n >= MIN_DOCUMENTS]
        rows = Rows.of(vocabulary, documents)
        fold = np.random.default_rng(1).permutation(len(documents)) % FOLDS
        earlier = np.zeros((len(documents), 0))
        models = []
        for target in labels.T.astype(float):
            if not target.any():
                models.append(None)
                earlier = np.column_stack([earlier, np.zeros(len(documents))])
                continue
            unseen = np.zeros(len(documents))
            for k in range(FOLDS):
                seen, held = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
                part = LinearModel.fit(rows.take(seen), earlier[seen], target[seen], len(vocabulary))
                unseen[held] = part.predict(rows.take(held), earlier[held])
            model = LinearModel.fit(rows, earlier, target, len(vocabulary))
            model.cut = _best_cut(unseen, target) if len(unseen) else 0.5
            models.append(model)
            earlier = np.column_stack([earlier, _log_odds(unseen)])
        return cls(tuple(categories), vocabulary, models)

    def predict(self, documents: list[np.ndarray]) -> np.ndarray:
        """One column of probabilities per category, NaN where nothing was learnt."""
        rows = Rows.of(self.vocabulary, documents)
        earlier, out = np.zeros((len(documents), 0)), []
        for model in self.models:
            out.append(model.predict(rows, earlier) if model else np.full(len(documents), np.nan))
            earlier = np.column_stack([earlier, _log_odds(out[-1]) if model else np.zeros(len(documents))])
        return np.column_stack(out) if out else earlier


def fit_chain(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], id_col: str = "doc_id", text_col: str = "text",
    max_rows: int = MAX_TRAINING_ROWS,
) -> ClassifierChain:
    """Fit the chain to at most ``max_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has the id and one 0/1 column per category; rows with a NULL among them are not used.
    """
    known = labels.dropna(subset=[id_col, *categories]).select(id_col, *categories)
    total = known.count()
    share = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1_000_000)) * F.lit(max(total, 1)) < F.lit(max_rows * 1_000_000)
    chosen = docs.select(id_col, text_col).join(known.where(share).limit(max_rows), id_col)

    def packed(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([words.tobytes() for words in distinct_words(texts)], pa.binary())]

    rows = map_texts(chosen, F.col(text_col), [id_col, *categories], "words binary", lambda: packed).toPandas().sort_values(id_col)
    documents = [np.frombuffer(words, np.uint64) for words in rows["words"]]
    return ClassifierChain.fit(documents, rows[list(categories)].to_numpy(), categories)


def score_toxicity(docs: DataFrame, chain: ClassifierChain, text_col: str = "text") -> DataFrame:
    """Add ``p_<category>`` and ``is_<category>`` to ``docs`` for each category of the chain.

    Whole texts are scored.  A NULL or empty text has no words and gets the chain's constant part.
    Without positive examples of a category its probability is NULL and no text belongs to it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def per_task():
        chain = shared.value

        def score(texts: pa.Array) -> list[pa.Array]:
            p = chain.predict(distinct_words(texts))
            cuts = [model.cut if model else np.inf for model in chain.models]
            return [column for k, cut in enumerate(cuts) for column in (pa.array(p[:, k], from_pandas=True), pa.array(p[:, k] >= cut))]

        return score

    added = ", ".join(f"p_{c} double, is_{c} boolean" for c in chain.categories)
    return map_texts(docs, text_col, docs.columns, added, per_task)
