"""Word shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017).

Each round hashes every shingle to a bin and a value, and each bin keeps the minimum value from the
first round that hits it. After ``n_bins`` rounds, each further round assigns all shingles to one
fixed bin, so every bin is filled even for a single shingle. The probability that two sketches
match in a bin equals the Jaccard similarity of their sets, and the number of matching bins
satisfies the same Chernoff bounds as independent MinHash values. Long texts need only one round.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cabcarbon.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_runs,
    list_array,
    mix64,
    sizes_to_offsets,
    is_run_start,
    struct_array,
    count_values,
)
from cabcarbon.llm.words import Words, split_words

_EMPTY_BIN = np.iinfo(np.uint64).max
_SHINGLES_PER_BATCH = 2048


def _build_shingles(
    words: Words, word_codes: np.ndarray, shingle_words: int
) -> tuple[np.ndarray, list]:
    """Return each shingle's document index, and one array of word codes per shingle position.

    A non-empty text with fewer than ``shingle_words`` words produces one zero-padded shingle.
    """
    n_words = words.per_text()
    doc_idx, shingle_idx = expand_runs(
        np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    )
    padded = np.insert(word_codes, np.repeat(words.offsets[1:], shingle_words - 1), 0)
    starts = words.offsets[doc_idx] + (shingle_words - 1) * doc_idx + shingle_idx
    return doc_idx, [padded[starts + offset] for offset in range(shingle_words)]


def compute_similarity_sketches(
    set_idx: np.ndarray, elements: np.ndarray, n_sets: int, n_bins: int
) -> np.ndarray:
    """Compute a sketch of ``n_bins`` values for each set from its hashed ``elements``."""
    sketches = np.full((n_sets, n_bins), _EMPTY_BIN)
    round_bits = (2 * n_bins).bit_length()
    next_round = 0
    while len(elements):
        # Later rounds never overwrite a filled bin, so rounds can safely be batched.
        rounds = np.arange(
            next_round, min(2 * next_round or 1, 2 * n_bins), dtype=np.uint64
        )[:, None]
        hashes = mix64(elements + rounds * GOLDEN_RATIO_64)
        bins = np.where(
            rounds < n_bins, (hashes & 0xFFFFFFFF) * n_bins >> 32, rounds % n_bins
        )
        values = rounds << 64 - round_bits | hashes >> round_bits
        flat_idx = set_idx * n_bins + bins.view(np.int64)
        np.minimum.at(sketches.reshape(-1), flat_idx.ravel(), values.ravel())
        has_empty_bins = (sketches == _EMPTY_BIN).any(axis=1)[set_idx]
        set_idx = set_idx[has_empty_bins]
        elements = elements[has_empty_bins]
        next_round = next_round + len(rounds)
    return sketches


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Texts are ASCII-lowercased, split on whitespace and represented as sets of distinct shingles.
    A text shorter than one shingle becomes a single shingle; a text with no words is an empty set.

    Attributes:
        shingle_words: the number of words per shingle.
        min_percent: the minimum Jaccard similarity, as an integer percentage.
        n_bins: the number of bins per sketch.
        max_miss: the maximum false negative rate, i.e. the probability that a pair exactly at the
            threshold shares no band.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_bins: int = 256
    max_miss: float = 5e-6

    SKETCHED = "struct<n_shingles: long, bands: array<long>>"

    @property
    def band_size(self) -> int:
        """The largest band size that satisfies ``max_miss``, which minimizes false positives."""
        sizes = np.arange(1, self.n_bins + 1)
        miss_rates = (1 - (self.min_percent / 100) ** sizes) ** (self.n_bins // sizes)
        return int(sizes[miss_rates <= self.max_miss].max(initial=1))

    def shingle_hashes(self, texts: pa.Array) -> pa.Array:
        """Return the hashes of each text's distinct shingles."""
        words = split_words(pc.ascii_lower(texts))
        doc_idx, columns = _build_shingles(words, words.hashes(), self.shingle_words)
        shingles = np.zeros(len(doc_idx), np.uint64)
        for column in columns:
            shingles = mix64(shingles * GOLDEN_RATIO_64 + column)
        is_first = ~pd.Index(
            shingles + doc_idx.view(np.uint64) * GOLDEN_RATIO_64
        ).duplicated()
        offsets = sizes_to_offsets(np.bincount(doc_idx[is_first], minlength=len(texts)))
        return list_array(offsets, shingles[is_first].view(np.int64))

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct shingle count and band hashes. Empty sets have no bands."""
        shingle_sets = self.shingle_hashes(texts)
        sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
        doc_idx = expand_runs(sizes)[0]
        shingles = shingle_sets.values.to_numpy().view(np.uint64)
        sketches = compute_similarity_sketches(
            doc_idx, shingles, len(texts), self.n_bins
        )[sizes > 0]
        n_bands, n_unused = divmod(self.n_bins, self.band_size)
        salted = mix64(
            sketches + np.arange(self.n_bins, dtype=np.uint64) * GOLDEN_RATIO_64
        )[:, n_unused:]
        bands = salted.reshape(-1, self.band_size).sum(axis=1).view(np.int64)
        offsets = sizes_to_offsets(n_bands * (sizes > 0))
        return struct_array(n_shingles=sizes, bands=list_array(offsets, bands))

    def linked(self, texts: pa.Array) -> np.ndarray:
        """Return the near-duplicate adjacency matrix by exact Jaccard similarity (no hashing)."""
        words = split_words(pc.ascii_lower(texts))
        word_codes = 1 + words.strings().dictionary_encode().indices.to_numpy()
        doc_idx, columns = _build_shingles(words, word_codes, self.shingle_words)
        shingles = columns[0].astype(np.int64)
        for column in columns[1:]:
            shingles, _ = pd.factorize(shingles << 32 | column)
        distinct_pairs, _ = count_values(shingles << 32 | doc_idx)
        shingles = distinct_pairs >> 32
        doc_idx = distinct_pairs & 0xFFFFFFFF
        sizes = np.bincount(doc_idx, minlength=len(texts))

        is_shared = (np.bincount(shingles) > 1)[shingles]
        shingles = np.cumsum(is_run_start(shingles[is_shared])) - 1
        doc_idx = doc_idx[is_shared]
        batch_ids, shingles = np.divmod(shingles, _SHINGLES_PER_BATCH)
        boundaries = np.flatnonzero(is_run_start(batch_ids))[1:]
        intersection = np.zeros((len(texts), len(texts)))
        for row_idx, col_idx in zip(
            np.split(doc_idx, boundaries), np.split(shingles, boundaries)
        ):
            incidence = np.zeros((len(texts), col_idx.max(initial=0) + 1), np.float32)
            incidence[row_idx, col_idx] = 1
            intersection += incidence @ incidence.T
        return (intersection > 0) & (
            100 * intersection
            >= self.min_percent * (sizes + sizes[:, None] - intersection)
        )
