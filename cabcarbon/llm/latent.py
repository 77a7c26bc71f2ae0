"""Latent semantic analysis (LSA) of passages: TF-IDF followed by a distributed randomised SVD.

A passage is a sliding window of ``PASSAGE_WORDS`` words. Windows overlap by half, so quotations
that span a boundary are not missed. Words are lower-cased, stripped of punctuation and hashed to
``N_TERMS`` terms, which bounds the model size regardless of the vocabulary.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.arrays import (
    GOLDEN_RATIO_64,
    SparseMatrix,
    binary_array,
    expand_runs,
    mix64,
    sizes_to_offsets,
    count_values,
    to_utf8_buffers,
)
from cabcarbon.llm.tasks import partition_by_group, map_text, iter_batch_slices
from cabcarbon.llm.words import DROP_PUNCTUATION, split_words
from cabcarbon.session import checkpoint, share, ship_package

STRIDE = 12
PASSAGE_WORDS = 2 * STRIDE
N_TERMS = 1 << 15

_PADDING_TERM = 0
_HALF_PASSAGES_PER_BATCH = 512
_N_OVERSAMPLES = 8
_PROJECTIONS_PER_PASSAGE = 4
_N_STRIPES = 32
_STRIPE_CELLS = 200_000


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's hash and term id, and each text's word offsets."""
    words = split_words(pc.utf8_lower(texts), DROP_PUNCTUATION)
    hashes = words.hashes()
    return hashes, 1 + (hashes % (N_TERMS - 1)).view(np.int64), words.offsets


def _pack_terms(texts: pa.Array) -> pa.Array:
    _, terms, offsets = _tokenize(texts)
    return binary_array(terms.astype("<u2").view(np.uint8), 2 * offsets)


def encode_terms(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with a binary ``terms`` column holding a two-byte term id per word."""
    return texts.withColumn("terms", map_text("text", _pack_terms, "binary")).drop(
        "text"
    )


class TermPassages:
    """Passages built from term-encoded texts. Any text with a word has at least one passage."""

    def __init__(self, terms: np.ndarray, word_offsets: np.ndarray) -> None:
        self.terms = terms
        self.word_offsets = word_offsets

        word_counts = np.diff(word_offsets)
        n_halves = np.where(
            word_counts > 0, np.maximum(-(-word_counts // STRIDE), 2), 0
        )
        half_offsets = sizes_to_offsets(n_halves)
        self._halves = np.full((half_offsets[-1], STRIDE), _PADDING_TERM, np.int32)
        text_indices, positions = expand_runs(word_counts)
        self._halves.reshape(-1)[
            STRIDE * half_offsets[text_indices] + positions
        ] = self.terms
        # Deduplicate terms within each half-passage so that a repeated word cannot dominate.
        self._halves.sort(axis=1)
        self._halves[:, 1:] *= self._halves[:, 1:] != self._halves[:, :-1]

        self.texts, passage_indices = expand_runs(np.maximum(n_halves - 1, 0))
        self.first_words = self.word_offsets[self.texts] + STRIDE * passage_indices
        self._first_halves = half_offsets[self.texts] + passage_indices

    def __len__(self) -> int:
        return len(self.texts)

    def term_rows(self) -> np.ndarray:
        """Return one row of term ids per passage, padded with ``_PADDING_TERM``."""
        return np.hstack(
            [self._halves[self._first_halves], self._halves[self._first_halves + 1]]
        )

    def lengths(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector."""
        terms = np.sort(self.term_rows(), axis=1)
        squared_idf = idf.take(terms) ** 2 * (terms != _PADDING_TERM)
        cross_terms = np.einsum(
            "ij,ij->i", squared_idf[:, 1:], terms[:, 1:] == terms[:, :-1]
        )
        return np.sqrt(squared_idf.sum(axis=1) + 2 * cross_terms).clip(min=1e-20)

    def tf_idf(self, idf: np.ndarray) -> SparseMatrix:
        """Return the TF-IDF matrix, with one L2-normalised row per passage."""
        terms = self.term_rows()
        flat_indices, counts = count_values(
            (N_TERMS * np.arange(len(self))[:, None] + terms)[terms != _PADDING_TERM]
        )
        rows, columns = np.divmod(flat_indices, N_TERMS)
        values = counts * idf[columns]
        values /= np.sqrt(np.bincount(rows, values**2))[rows]
        return SparseMatrix(
            (len(self), N_TERMS), rows, columns, values.astype(np.float32)
        )

    def sums(self, term_vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Sum each passage's term vectors, yielding ``(first passage index, sums)`` batches.

        Each half-passage is summed once and reused by both passages that contain it.
        """
        for offset in range(0, len(self), _HALF_PASSAGES_PER_BATCH):
            starts = self._first_halves[offset : offset + _HALF_PASSAGES_PER_BATCH]
            terms_by_position = self._halves[starts[0] : starts[-1] + 2].T
            half_sums = term_vectors.take(terms_by_position[0], axis=0)
            for terms in terms_by_position[1:]:
                half_sums += term_vectors.take(terms, axis=0)
            yield offset, half_sums[starts - starts[0]] + half_sums[
                starts - starts[0] + 1
            ]


class Passages(TermPassages):
    """Passages built from a batch of raw texts. ``words`` holds the word hashes."""

    def __init__(self, texts: pa.Array) -> None:
        self.words, terms, word_offsets = _tokenize(texts)
        super().__init__(terms, word_offsets)


def _unpack_terms(terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_utf8_buffers(terms)
    return data.view("<u2"), offsets // 2


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model that projects term counts into the latent space.

    ``term_vectors`` is IDF times ``V``, divided by the singular values. This whitening keeps
    function-word components from dominating.
    """

    idf: np.ndarray
    term_vectors: np.ndarray

    def embed(self, passages: Passages) -> Iterator[tuple[int, np.ndarray]]:
        """Yield L2-normalised passage embeddings, batched as in :meth:`Passages.sums`."""
        for offset, vectors in passages.sums(self.term_vectors):
            norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(min=1e-20)
            yield offset, vectors / norms[:, None]


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute each term's smoothed IDF over all rows returned by :func:`encode_terms`."""
    ship_package(texts.sparkSession)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_TERMS, np.int64)
        for batch in batches:
            counts[_PADDING_TERM] += len(batch)
            for rows in iter_batch_slices(batch["terms"]):
                term_ids, offsets = _unpack_terms(batch["terms"][rows])
                row_offsets = N_TERMS * np.arange(len(offsets) - 1, dtype=np.int32)
                flat_indices, _ = count_values(
                    row_offsets.repeat(np.diff(offsets)) + term_ids
                )
                counts += np.bincount(flat_indices % N_TERMS, minlength=N_TERMS)
        terms = np.flatnonzero(counts)
        yield pa.record_batch({"term": terms, "n": counts[terms]})

    totals = (
        texts.mapInArrow(count_doc_frequencies, "term long, n long")
        .groupBy("term")
        .sum("n")
        .toArrow()
    )
    counts = np.bincount(*(column.to_numpy() for column in totals), N_TERMS)
    idf = np.log((2 + counts[_PADDING_TERM]) / (1 + counts))
    idf[_PADDING_TERM] = 0
    return idf.astype(np.float32)


def fit_latent_space(
    texts: DataFrame,
    idf: np.ndarray,
    rank: int,
    ridge: float = 0,
    seed: int = 0,
    n_tasks: int = 1,
) -> LatentSpace:
    """Fit the top ``rank`` components of all passages in ``text``, weighted by ``weight``.

    Uses the two-pass randomised SVD of Halko, Martinsson and Tropp (2011). The passage matrix
    ``A`` is never collected. Tasks first return sparse random projections of its rows, which give
    a basis ``Q``, and then the small Gram matrix of ``AQ``. Each row is seeded by a hash of all its
    columns, so an id column distinguishes duplicates and partitioning does not affect the result.
    Stored output of :func:`encode_terms` is also accepted and is not tokenised again.

    Args:
        ridge: regularisation added to the squared singular values, to avoid amplifying components
            that fall below this value.
        n_tasks: number of tasks per pass, if above the default parallelism. Each emits one matrix.
    """
    n_tasks = max(n_tasks, texts.sparkSession.sparkContext.defaultParallelism)
    encoded = encode_terms(texts) if "text" in texts.columns else texts
    row_seed = F.xxhash64(F.lit(seed), *encoded.columns).alias("chance")
    seeded = encoded.select("terms", "weight", row_seed).coalesce(n_tasks)

    basis = _aggregate_passages(
        seeded, idf, _add_random_projections, None, (N_TERMS, rank + _N_OVERSAMPLES)
    )
    basis[_PADDING_TERM] = 0
    basis *= idf[:, None]
    basis = _orthonormalize(basis)
    basis *= idf[:, None]
    gram = _aggregate_passages(
        seeded, idf, _add_gram, basis, (basis.shape[1], basis.shape[1])
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    top_indices = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues[-1])[-rank:]
    whitening = eigenvectors[:, top_indices] / np.sqrt(eigenvalues[top_indices] + ridge)
    return LatentSpace(idf, _multiply_in_place(basis, whitening))


def _add_random_projections(
    total: np.ndarray,
    passages: TermPassages,
    scales: np.ndarray,
    chances: np.ndarray,
    _: None,
) -> None:
    """Add each passage's scaled term counts to a few random columns, with random signs."""
    positions = passages.first_words - passages.word_offsets[passages.texts]
    random_bits = chances[passages.texts] + positions.view(np.uint64) * GOLDEN_RATIO_64
    row_offsets = passages.term_rows() * np.int64(total.shape[1])
    for columns in np.array_split(np.arange(total.shape[1]), _PROJECTIONS_PER_PASSAGE):
        random_bits = mix64(random_bits)
        flat_indices = row_offsets + columns[random_bits % len(columns), None]
        signed_scales = np.where(random_bits >> 63, scales, -scales)
        np.add.at(
            total.reshape(-1), flat_indices.ravel(), signed_scales.repeat(PASSAGE_WORDS)
        )


def _add_gram(
    total: np.ndarray,
    passages: TermPassages,
    scales: np.ndarray,
    _: np.ndarray,
    basis: np.ndarray,
) -> None:
    for offset, vectors in passages.sums(basis):
        vectors *= scales[offset : offset + len(vectors), None]
        total += vectors.T @ vectors


def _aggregate_passages(
    texts: DataFrame,
    idf: np.ndarray,
    accumulate: Callable,
    operand: np.ndarray | None,
    shape: tuple,
) -> np.ndarray:
    """Aggregate all passage batches into one matrix using ``accumulate``.

    Tasks sum the matrix in stripes, which the driver fetches one at a time to avoid holding two
    copies in memory.
    """
    operand_bc = share(texts.sparkSession, operand)
    n_stripes = math.ceil(math.prod(shape) / _STRIPE_CELLS)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.float32)
        for batch in batches:
            sqrt_weights = np.sqrt(batch["weight"].to_numpy()).astype(np.float32)
            row_seeds = batch["chance"].to_numpy().view(np.uint64)
            for rows in iter_batch_slices(batch["terms"]):
                passages = TermPassages(*_unpack_terms(batch["terms"][rows]))
                scales = sqrt_weights[rows][passages.texts] / passages.lengths(idf)
                accumulate(total, passages, scales, row_seeds[rows], operand_bc.value)
        for stripe_id, stripe in enumerate(np.array_split(total.ravel(), n_stripes)):
            yield pa.record_batch(
                {"group": np.int32([stripe_id]), "cells": [stripe.tobytes()]}
            )

    def sum_stripe(partial_sums: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(part, np.float32)
            for part in sorted(partial_sums["cells"].to_pylist())
        )
        return pa.table(
            {"group": partial_sums["group"][:1], "cells": [total.tobytes()]}
        )

    schema = "group int, cells binary"
    partial_sums = texts.mapInArrow(aggregate_partition, schema)
    stripes = checkpoint(
        partition_by_group(partial_sums, n_stripes).applyInArrow(sum_stripe, schema)
    )
    result = np.zeros(shape, np.float32)
    stripe_views = np.array_split(result.reshape(-1), n_stripes)
    for stripe_id, cells in stripes.toLocalIterator():
        stripe_views[stripe_id][:] = np.frombuffer(cells, np.float32)
    operand_bc.destroy()
    return result


def _orthonormalize(vectors: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis of the column space. A second pass corrects rounding error."""
    for _ in range(2):
        blocks = (block.astype(float) for block in np.array_split(vectors, _N_STRIPES))
        eigenvalues, eigenvectors = np.linalg.eigh(
            sum(block.T @ block for block in blocks)
        )
        is_nonzero = eigenvalues > 1e-10 * eigenvalues[-1]
        vectors = _multiply_in_place(
            vectors, eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
        )
    return vectors


def _multiply_in_place(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right``, overwriting ``left``. The product must be no wider than ``left``."""
    product = left.reshape(-1)[: len(left) * right.shape[1]].reshape(len(left), -1)
    for rows, target in zip(
        np.array_split(left, _N_STRIPES), np.array_split(product, _N_STRIPES)
    ):
        target[:] = rows @ right.astype(left.dtype)
    return product
