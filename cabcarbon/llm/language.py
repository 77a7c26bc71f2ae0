"""Language identification with a string kernel and kernel ridge regression.

The kernel counts the distinct byte n-grams (lengths 1 to 4) shared by two texts, normalised so
that a text's kernel with itself is 1. A one-vs-rest regression is fitted for each language in the
span of a small set of landmark passages (the Nystrom method). Tasks compute the kernel rows of the
training texts and return only their moment matrices.
"""

from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.arrays import (
    SparseMatrix,
    read_at_byte_offsets,
    is_run_start,
    struct_array,
    to_utf8_buffers,
)
from cabcarbon.llm.sampling import bounded_sample
from cabcarbon.llm.tasks import (
    partition_by_hash,
    map_text,
    iter_batch_slices,
    sanitize_text,
)
from cabcarbon.session import share, stash

UNDETERMINED = "und"

_MAX_ORDER = 4
_SPACE = ord(" ")
_LETTERS_ONLY = bytes(
    b if b >= 128 or chr(b) in ascii_lowercase else _SPACE for b in range(256)
)
_KERNEL_COLUMNS = 4096
_N_SHARDS = 8


def extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-grams as sorted text indices and zero-padded n-grams.

    Texts are lower-cased and wrapped in spaces. Runs of ASCII non-letters collapse to one space.
    """
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    data, offsets = to_utf8_buffers(padded)
    data = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY), np.uint8)
    keep_mask = is_run_start(data) | (data != _SPACE)
    keep_mask[offsets[:-1]] = True
    lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    longest = read_at_byte_offsets(data[keep_mask], ">u4").astype(np.int64)
    for n_left in range(1, _MAX_ORDER):
        longest[(np.cumsum(lengths) - n_left)[lengths >= n_left]] &= _prefix_mask(
            n_left
        )

    # Sorting the longest n-grams also sorts their prefixes, which are the lower-order n-grams.
    keys = np.sort(np.repeat(np.arange(len(texts)) << 32, lengths) | longest)
    keys_by_order = []
    for order in range(_MAX_ORDER, 0, -1):
        keys &= _prefix_mask(order)
        keys = keys[is_run_start(keys)]
        keys_by_order.append(keys[keys != keys & _prefix_mask(order - 1)])
    keys = np.sort(np.concatenate(keys_by_order), kind="stable")
    return keys >> 32, keys & 0xFFFFFFFF


def _prefix_mask(n_bytes: int) -> int:
    return -1 << 8 * (_MAX_ORDER - n_bytes)


def _build_presence_matrix(texts: pa.Array, ngrams: pd.Index) -> SparseMatrix:
    """Build a text-by-``ngrams`` indicator matrix, L2-normalised over each text's full n-gram set."""
    rows, text_ngrams = extract_ngrams(texts)
    scales = (np.bincount(rows) ** -0.5).astype(np.float32)
    columns = ngrams.get_indexer(text_ngrams)
    rows = rows[columns >= 0]
    columns = columns[columns >= 0]
    return SparseMatrix((len(texts), len(ngrams)), rows, columns, scales[rows])


class Landmarks:
    """Reference passages for the Nystrom kernel approximation."""

    def __init__(self, passages: pa.Array) -> None:
        self.ngrams = pd.Index(np.unique(extract_ngrams(passages)[1]))
        self.presence = _build_presence_matrix(passages, self.ngrams)

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between texts (rows) and landmarks (columns)."""
        presence = _build_presence_matrix(texts, self.ngrams)
        kernel = np.zeros((len(texts), self.presence.shape[0]))
        for start in range(0, len(self.ngrams), _KERNEL_COLUMNS):
            landmark_block = self.presence.dense_columns(start, _KERNEL_COLUMNS)
            kernel += presence.dense_columns(start, _KERNEL_COLUMNS) @ landmark_block.T
        return kernel


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language classifier.

    ``weights`` is the landmarks' transposed presence matrix times their regression coefficients.
    """

    languages: list[str]
    ngrams: pd.Index
    weights: np.ndarray

    def predict(self, text: Column | str = "text") -> Column:
        """Predict the language of each full text as a struct of ``lang`` and ``score``.

        The score is the top language's regression output, clipped to [0, 1]. It is low for texts
        that are mixed-language, very short or unlike any landmark. Ties go to the language that
        sorts first. Null texts, texts with no letters, and all texts if the training set was empty
        get ``und`` with score 0.
        """
        return map_text(text, self._predict, "struct<lang: string, score: double>")

    def _predict(self, texts: pa.Array) -> pa.Array:
        scores = _build_presence_matrix(texts, self.ngrams) @ self.weights
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predictions = pa.array(self.languages).take(scores.argmax(axis=1))
        return struct_array(
            lang=pc.if_else(has_letter, predictions, UNDETERMINED),
            score=pc.if_else(has_letter, scores.max(axis=1).clip(0, 1), 0.0),
        )


def train_language_identifier(
    docs: DataFrame,
    max_examples: int = 8_000,
    n_landmarks: int = 384,
    landmark_chars: int = 2_000,
    ridge: float = 0.03,
) -> LanguageIdentifier:
    """Train a language identifier on ``text`` and ``lang``. ``doc_id`` only affects sampling.

    Rows with a null in any of these columns, or with no letters, are ignored. Duplicate rows
    count once.

    Args:
        max_examples: maximum number of full training texts, balanced across languages.
        n_landmarks: maximum number of landmarks, also balanced. Allow a few dozen per language.
        landmark_chars: length of each landmark passage, taken from the middle of a text.
        ridge: regularisation strength on the norm of each regression function.
    """
    labelled = docs.where(F.col("lang").isNotNull()).select(
        "doc_id", F.col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    sample = bounded_sample(labelled, max_examples, evenly_by="lang")
    examples = stash(sample.where(F.col("text").rlike(r"\p{L}")))
    languages = sorted(lang for (lang,) in examples.select("lang").distinct().collect())
    if not languages:
        return LanguageIdentifier(
            [UNDETERMINED], pd.Index([], dtype="int64"), np.zeros((0, 1))
        )

    start = F.greatest(F.lit(1), ((F.length("text") - landmark_chars) / 2).cast("int"))
    landmark_docs = bounded_sample(examples, n_landmarks, evenly_by="lang")
    passages = landmark_docs.select(
        F.substring("text", start, landmark_chars)
    ).collect()
    passages = pa.array(sorted(passage for (passage,) in passages), pa.string())
    landmarks = Landmarks(passages)

    gram, sums_by_language = np.hsplit(
        _compute_normal_equations(examples, landmarks, languages), [len(passages)]
    )
    # Diagonal jitter keeps the system non-singular when there are duplicate landmarks.
    penalty = ridge * landmarks.kernel(passages) + 1e-6 * np.eye(len(passages))
    coefficients = np.linalg.solve(gram + penalty, sums_by_language)
    weights = landmarks.presence.transposed() @ coefficients
    return LanguageIdentifier(languages, landmarks.ngrams, weights)


def _compute_normal_equations(
    examples: DataFrame, landmarks: Landmarks, languages: list[str]
) -> np.ndarray:
    """Compute ``[K'K | K'Y]`` for kernel matrix ``K`` and one-hot language labels ``Y``."""
    landmarks_bc = share(examples.sparkSession, landmarks)

    def compute_moments(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        texts = shard["text"].combine_chunks()
        one_hot = shard["lang"].to_numpy()[:, None] == np.array(languages, object)
        kernel = np.vstack(
            [
                landmarks_bc.value.kernel(texts[rows])
                for rows in iter_batch_slices(texts)
            ]
        )
        return pa.table(
            {"cells": [(kernel.T @ np.hstack([kernel, one_hot])).tobytes()]}
        )

    shards = partition_by_hash(examples, _N_SHARDS, "doc_id")
    partial_sums = shards.applyInArrow(compute_moments, "cells binary").collect()
    total = sum(np.frombuffer(cells) for (cells,) in sorted(partial_sums))
    return total.reshape(landmarks.presence.shape[0], -1)
