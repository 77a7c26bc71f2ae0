"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

Follow-the-regularised-leader (McMahan et al., 2013) learns from one example at a time. To distribute
training, each shard of the examples runs one epoch from the same initial state, and the resulting
states are averaged before the next epoch.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.frames import broadcast_if_small
from cabcarbon.llm.arrays import SparseMatrix, mix64, is_run_start, count_values
from cabcarbon.llm.sampling import bounded_sample
from cabcarbon.llm.tasks import (
    partition_by_hash,
    map_text,
    iter_batch_slices,
    sanitize_text,
)
from cabcarbon.llm.words import SEPARATE_PUNCTUATION, hash_ngrams, split_words
from cabcarbon.session import share, stash

_DITTO, _INTERCEPT = mix64(np.array([1, 2], np.uint64))
_EXAMPLES_PER_SHARD = 2_500


def build_hashed_ngram_features(
    texts: pa.Array, n_features: int, max_order: int
) -> SparseMatrix:
    """Return one L2-normalised row per text: the square roots of its hashed n-gram frequencies.

    Case is preserved and runs of punctuation count as tokens. A token that repeats the previous one
    is replaced with a placeholder, so repetition gives the same feature for any word. Every text
    also gets a constant intercept feature, which is the only feature of an empty text.
    """
    words = split_words(texts, SEPARATE_PUNCTUATION)
    text_indices = words.owners()
    tokens = words.hashes()
    tokens[~is_run_start(tokens) & ~is_run_start(text_indices)] = _DITTO
    text_indices, hashes = hash_ngrams(text_indices, tokens, max_order)
    text_indices = np.concatenate([text_indices, np.arange(len(texts))])
    hashes = np.concatenate([hashes, np.full(len(texts), _INTERCEPT)])
    flat_indices, counts = count_values(
        text_indices * n_features + (hashes % n_features).view(np.int64)
    )
    rows, columns = np.divmod(flat_indices, n_features)
    values = np.sqrt(counts / np.bincount(text_indices)[rows])
    return SparseMatrix((len(texts), n_features), rows, columns, values)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal optimizer. Its state has two rows: adjusted and squared gradient sums."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.1
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        grad_sums, sq_grad_sums = state
        thresholded = grad_sums.clip(-self.l1, self.l1) - grad_sums
        return thresholded / (
            (self.beta + np.sqrt(sq_grad_sums)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, features: SparseMatrix, labels: np.ndarray
    ) -> None:
        """Update ``state`` in place, one example at a time."""
        row_offsets = np.searchsorted(features.rows, np.arange(len(labels) + 1))
        for label, (start, end) in zip(labels, pairwise(row_offsets)):
            columns = features.columns[start:end]
            values = features.values[start:end]
            grad_sums, sq_grad_sums = active_state = state[:, columns]
            weights = self.weights(active_state)
            gradient = (_sigmoid(weights @ values) - label) * values
            new_sq_grad_sums = sq_grad_sums + gradient**2
            sigma = (np.sqrt(new_sq_grad_sums) - np.sqrt(sq_grad_sums)) / self.alpha
            state[:, columns] = grad_sums + gradient - sigma * weights, new_sq_grad_sums


@dataclass(frozen=True)
class QualityClassifier:
    weights: np.ndarray
    max_order: int

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1 for each full text.

        Null is treated as empty text. An untrained model scores every text 0.5.
        """
        return map_text(text, self._score, "double")

    def _score(self, texts: pa.Array) -> pa.Array:
        features = build_hashed_ngram_features(texts, len(self.weights), self.max_order)
        return pa.array(_sigmoid(features @ self.weights[:, None]).ravel())


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    n_features: int = 1 << 18,
    max_order: int = 2,
    n_passes: int = 3,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> QualityClassifier:
    """Train a classifier to predict the binary ``label_col`` from ``text``, joining on ``doc_id``.

    Null ids, labels other than 0 and 1, and labels without a document are ignored. Duplicate ids
    count once, with their highest label. Null text is treated as empty.

    Args:
        max_examples: maximum number of labelled documents to train on.
        n_features: number of features that the n-grams are hashed into.
        max_order: maximum n-gram length, in words.
        n_passes: number of training epochs.
    """
    doc_labels = labels.select("doc_id", F.col(label_col).cast("double").alias("label"))
    sampled_labels = bounded_sample(
        doc_labels.where(F.col("label").isin(0, 1)), max_examples
    )
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    joined = texts.join(broadcast_if_small(sampled_labels, max_examples), "doc_id")
    examples = stash(joined.groupBy("doc_id", "label").agg(F.max("text").alias("text")))
    n_shards = math.ceil(examples.count() / _EXAMPLES_PER_SHARD)

    state = np.zeros((2, n_features), np.float32)
    for epoch in range(n_passes if n_shards else 0):
        shuffled = examples.withColumn("turn", F.xxhash64("doc_id", F.lit(epoch)))
        state = _train_epoch(shuffled, n_shards, state, optimizer, max_order)
    return QualityClassifier(optimizer.weights(state.astype(float)), max_order)


def _train_epoch(
    examples: DataFrame,
    n_shards: int,
    initial_state: np.ndarray,
    optimizer: FtrlOptimizer,
    max_order: int,
) -> np.ndarray:
    broadcast_state = share(examples.sparkSession, initial_state)

    def train_shard(shard: pa.Table) -> pa.Table:
        state = broadcast_state.value.copy()
        shard = shard.sort_by("turn")
        texts = shard["text"].combine_chunks()
        labels = shard["label"].to_numpy()
        for rows in iter_batch_slices(texts):
            optimizer.learn(
                state,
                build_hashed_ngram_features(texts[rows], state.shape[1], max_order),
                labels[rows],
            )
        return pa.table({"state": [state.tobytes()]})

    states = (
        partition_by_hash(examples, n_shards, "turn")
        .applyInArrow(train_shard, "state binary")
        .collect()
    )
    total = sum(
        np.frombuffer(state, initial_state.dtype) for (state,) in sorted(states)
    )
    return total.reshape(initial_state.shape) / len(states)
