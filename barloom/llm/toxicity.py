"""Score toxicity categories with a classifier chain (Read et al., 2011).

Each link is a logistic regression on a document's terms and the predicted probabilities of the
earlier categories. Training uses out-of-fold probabilities, so later links learn how reliable they
are on unseen documents. Term features are binary, so a slur carries the same weight regardless of
document length.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, size, xxhash64

from barloom.llm.hashing import hash_ranges
from barloom.llm.optimize import minimize
from barloom.llm.rows import annotate, deterministic_sample
from barloom.llm.texts import LETTER_OR_DIGIT, Words, flatten_bytes, list_array
from barloom.sources.scratch import materialize

MAX_EXAMPLES = 20_000
MAX_EXAMPLE_TERMS = 6_000_000

# A fixed-length word prefix is added as a stem term, shared by inflections and compounds.
_STEM_BYTES = 6
# Feature selection: a term must be this many times as frequent in positive examples as in negative
# ones, and the difference must be significant under a likelihood-ratio test (G-test).
_MIN_LIFT = 4.0
_MIN_G_STATISTIC = 10.0
_REGULARIZATION = 1.0


class Terms(NamedTuple):
    """Sparse document-term pairs: ``hashes[term]`` occurs in ``doc``. May contain duplicates."""

    docs: int
    doc: np.ndarray
    term: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        """Tokenize full texts into lowercase words, adding stems for the longer words."""
        words = Words.of(pc.utf8_lower(texts), LETTER_OR_DIGIT)
        encoded = words.values().dictionary_encode()
        data, offsets = flatten_bytes(encoded.dictionary)
        data = data.tobytes()
        has_stem = np.diff(offsets) > _STEM_BYTES
        starts = offsets[:-1][has_stem]
        word_hashes = hash_ranges(data, offsets[:-1], offsets[1:])
        stem_hashes = hash_ranges(data, starts, starts + _STEM_BYTES)
        doc = np.repeat(np.arange(len(texts)), words.counts)
        word = encoded.indices.to_numpy()
        stemmed = np.flatnonzero(has_stem[word])
        stem = (len(word_hashes) + np.cumsum(has_stem) - 1)[word[stemmed]]
        hashes = np.append(word_hashes, stem_hashes).view(np.int64)
        return cls(
            len(texts), np.append(doc, doc[stemmed]), np.append(word, stem), hashes
        )

    def among(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (document index, vocabulary index) pairs for terms in ``vocabulary``."""
        indices = (
            pc.index_in(self.hashes, pa.array(vocabulary))
            .fill_null(-1)
            .to_numpy()[self.term]
        )
        matched = np.flatnonzero(indices >= 0)
        pairs = np.sort(self.doc[matched].astype(np.int64) << 32 | indices[matched])
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        return pairs >> 32, pairs & 0xFFFFFFFF


@dataclass(frozen=True)
class Link:
    """A logistic regression model for one category."""

    vocabulary: np.ndarray
    term_weights: np.ndarray
    earlier_weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, terms: Terms, earlier_probs: np.ndarray, labels: np.ndarray) -> "Link":
        """Fit on documents labelled 0 or 1, ignoring those with a NaN label.

        Each term is scaled by its log lift (Wang and Manning, 2012), so regularization penalizes
        weak predictors more than strong ones.
        """
        selected, scales = _select_predictive_terms(terms, labels)
        doc, term = terms.among(terms.hashes[selected])
        has_label = ~np.isnan(labels)
        y = np.nan_to_num(labels)
        dense = np.column_stack([earlier_probs, np.ones(terms.docs)])
        prior_logit = np.log((y.sum() + 0.5) / (has_label.sum() - y.sum() + 1))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights, dense_weights = np.split(params, [len(selected)])
            logits = (
                np.bincount(doc, (weights * scales)[term], terms.docs)
                + dense @ dense_weights
                + prior_logit
            )
            errors = (_sigmoid(logits) - y) * has_label
            term_gradient = np.bincount(term, errors[doc], len(selected)) * scales
            gradient = np.append(term_gradient, errors @ dense)
            loss = (np.logaddexp(0, logits) - y * logits) @ has_label
            return (
                loss + _REGULARIZATION / 2 * (params @ params),
                gradient + _REGULARIZATION * params,
            )

        weights, dense_weights = np.split(
            minimize(objective, len(selected) + dense.shape[1]), [len(selected)]
        )
        return cls(
            terms.hashes[selected],
            weights * scales,
            dense_weights[:-1],
            dense_weights[-1] + prior_logit,
        )

    def predict(self, terms: Terms, earlier_probs: np.ndarray) -> np.ndarray:
        """Predict each document's probability, given those of the earlier categories."""
        doc, term = terms.among(self.vocabulary)
        term_logits = np.bincount(doc, self.term_weights[term], terms.docs)
        return _sigmoid(term_logits + earlier_probs @ self.earlier_weights + self.bias)


@dataclass(frozen=True)
class ClassifierChain:
    """A multi-label classifier with one `Link` per category, applied in order."""

    categories: Sequence[str]
    links: Sequence[Link]

    @classmethod
    def fit(
        cls, terms: Terms, labels: dict[str, np.ndarray], fold_ids: np.ndarray
    ) -> "ClassifierChain":
        """Fit the links in order, passing out-of-fold predictions to later links as features."""
        links = []
        earlier_probs = np.zeros((terms.docs, 0))
        for y in labels.values():
            links.append(Link.fit(terms, earlier_probs, y))
            if len(links) < len(labels):
                earlier_probs = np.column_stack(
                    [
                        earlier_probs,
                        predict_out_of_fold(terms, earlier_probs, y, fold_ids),
                    ]
                )
        return cls(list(labels), links)

    def predict(self, terms: Terms) -> np.ndarray:
        """Return a probability matrix with one row per document and one column per category."""
        scores = np.zeros((terms.docs, 0))
        for link in self.links:
            scores = np.column_stack([scores, link.predict(terms, scores)])
        return scores


def predict_out_of_fold(
    terms: Terms, earlier_probs: np.ndarray, labels: np.ndarray, fold_ids: np.ndarray
) -> np.ndarray:
    """Predict each document's probability using a link fitted with its fold's labels held out."""
    scores = np.zeros(terms.docs)
    for held_out in (fold_ids == fold_id for fold_id in np.unique(fold_ids)):
        link = Link.fit(terms, earlier_probs, np.where(held_out, np.nan, labels))
        scores[held_out] = link.predict(terms, earlier_probs)[held_out]
    return scores


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    folds: int = 4,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_EXAMPLE_TERMS,
) -> ClassifierChain:
    """Train a classifier chain on ``labels``, which has ``doc_id`` and a 0/1 column per category.

    Training runs on the driver, on a deterministic sample of at most ``max_examples`` labelled
    documents and ``max_terms`` total terms. A null label excludes the document from that link, and
    duplicate labels resolve to their maximum. Labels with no matching document are ignored.
    Duplicate texts share a fold. A category with no positive examples is never predicted.
    """
    label_array = array(
        *(F.max(col(name).cast("double")) for name in categories)
    ).alias("marks")
    sampled_labels = broadcast(
        deterministic_sample(
            labels.groupBy("doc_id").agg(label_array), max_examples, "doc_id"
        )
    )
    examples = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    examples = annotate(examples, _distinct_terms, "terms array<long>")
    examples = examples.select(
        "draw", xxhash64("text").alias("content"), "marks", "terms"
    )
    sample = _limit_to_term_budget(
        materialize(examples, "toxicity-examples"), max_terms
    )

    doc_terms = sample["terms"]
    encoded = pc.list_flatten(doc_terms).combine_chunks().dictionary_encode()
    doc = np.repeat(
        np.arange(len(doc_terms), dtype=np.int32), pc.list_value_length(doc_terms)
    )
    terms = Terms(
        len(doc_terms), doc, encoded.indices.to_numpy(), encoded.dictionary.to_numpy()
    )
    label_matrix = np.array(sample["marks"].to_pylist(), float).reshape(
        -1, len(categories)
    )
    fold_ids = sample["content"].to_numpy() % folds
    return ClassifierChain.fit(terms, dict(zip(categories, label_matrix.T)), fold_ids)


def score_toxicity(
    docs: DataFrame,
    chain: ClassifierChain,
    reject: Sequence[str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add a ``p_<category>`` probability column per category and a ``toxic`` flag.

    A document is toxic if any category in ``reject`` (default: all) has a probability strictly
    above ``threshold``. Null or empty text has no terms and scores the same as harmless text. Rows
    are scored independently, including duplicates. Empty input returns an empty DataFrame.
    """
    reject_indices = [
        chain.categories.index(name) for name in reject or chain.categories
    ]

    def score_batch(texts: pa.Array) -> list:
        scores = chain.predict(Terms.of(texts))
        return [*scores.T, (scores[:, reject_indices] > threshold).any(axis=1)]

    schema = (
        "".join(f"`p_{name}` double, " for name in chain.categories) + "toxic boolean"
    )
    return annotate(docs, score_batch, schema, chunk_bytes=2 << 20)


def _distinct_terms(texts: pa.Array) -> list:
    terms = Terms.of(texts)
    doc, term = terms.among(terms.hashes)
    return [list_array(terms.hashes[term], doc, len(texts))]


def _limit_to_term_budget(examples: DataFrame, max_terms: int) -> pa.Table:
    """Collect the examples with the lowest ``draw`` values that together fit in ``max_terms``."""
    sizes = examples.groupBy("draw").agg(F.sum(size("terms") + 1).alias("size"))
    sizes = sizes.toArrow().sort_by("draw")
    cutoff_index = np.searchsorted(
        np.cumsum(sizes["size"].to_numpy()), max_terms, "right"
    )
    if cutoff_index < len(sizes):
        examples = examples.filter(col("draw") < sizes["draw"][cutoff_index].as_py())
    return examples.toArrow()


def _select_predictive_terms(
    terms: Terms, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and log lifts of terms that meet the lift and G-test thresholds."""
    pos_counts, neg_counts = (
        np.bincount(
            terms.term[(labels == value)[terms.doc]], minlength=len(terms.hashes)
        )
        for value in (1, 0)
    )
    pos_rate = (pos_counts.sum() + 1) / (pos_counts.sum() + neg_counts.sum() + 2)
    candidates = np.flatnonzero(pos_counts > 1)
    pos_counts, neg_counts = pos_counts[candidates], neg_counts[candidates]
    lift = (
        (pos_counts + pos_rate)
        / pos_rate
        / ((neg_counts + 1 - pos_rate) / (1 - pos_rate))
    )
    g_statistic = sum(
        2 * count * np.log(np.maximum(count, 1) / (rate * (pos_counts + neg_counts)))
        for count, rate in ((pos_counts, pos_rate), (neg_counts, 1 - pos_rate))
    )
    is_predictive = (lift >= _MIN_LIFT) & (g_statistic >= _MIN_G_STATISTIC)
    return candidates[is_predictive], np.log(lift[is_predictive])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
