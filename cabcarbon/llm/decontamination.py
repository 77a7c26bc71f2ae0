"""Benchmark decontamination: find documents that quote or paraphrase benchmark items.

Every document passage is compared with the item passages by cosine similarity in a latent semantic
space. Each candidate is then verified against its context window using two IDF-weighted scores:
ordered overlap with the item (longest common subsequence) and unordered overlap with its answer.

An excerpt also counts as a leak, regardless of item length: either a near-complete, in-order match
of one item passage, or an exact n-gram match. These n-grams are looked up at every word position,
regardless of cosine similarity. Short items, whose signal would be diluted by the rest of a
passage, also generate candidates through shorter n-grams. The benchmark is broadcast one
size-bounded block at a time.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.frames import union_all
from cabcarbon.llm.arrays import GOLDEN_RATIO_64, expand_runs, count_values
from cabcarbon.llm.latent import (
    PASSAGE_WORDS,
    STRIDE,
    LatentSpace,
    Passages,
    encode_terms,
    fit_latent_space,
    compute_idf,
)
from cabcarbon.llm.tasks import map_text, sanitize_text
from cabcarbon.prefilter import KeyFilter
from cabcarbon.session import checkpoint, stash

_MATCHES_SCHEMA = (
    "array<struct<item_id: long, overlap: double, answer_overlap: double>>"
)
_MATCH_TYPE = pa.struct(
    {"item_id": "int64", "overlap": "double", "answer_overlap": "double"}
)
_PREFILTER_BITS = 20
# A six-word item with one word changed still has this many consecutive words intact.
_CUE_WORDS = 3
# Approximate text size per task when fitting a latent space, far larger than its output matrix.
_BYTES_PER_TASK = 256 << 20


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for selecting candidate passages and confirming them as leaks.

    Attributes:
        cosine: the minimum similarity between a document passage and an item passage.
        quotation: the ordered overlap with an item that counts as a leak on its own.
        paraphrase: the lower overlap that suffices if the answer overlap also reaches ``answer``.
        item_words: the minimum item length in words. Shorter items could match by chance.
        excerpt: the ordered overlap with one item passage that counts as a leak on its own.
        run_words: the length of an exact n-gram match that counts as a leak on its own.
    """

    cosine: float = 0.5
    quotation: float = 0.65
    paraphrase: float = 0.4
    answer: float = 0.8
    item_words: int = 6
    excerpt: float = 0.8
    run_words: int = 13


def common_subsequence_weight(
    words: np.ndarray, weights: np.ndarray, other: np.ndarray
) -> float:
    """Return the maximum total weight of a common subsequence of ``words`` and ``other``."""
    best = np.zeros(len(other) + 1)
    for word, weight in zip(words, weights):
        extended = np.maximum(best[1:], best[:-1] + weight * (other == word))
        np.maximum.accumulate(extended, out=best[1:])
    return float(best[-1])


class _WeightedPhrase:
    """A word sequence with IDF weights normalized to sum to 1."""

    def __init__(self, words: np.ndarray, idf: np.ndarray) -> None:
        self.words = words
        self.shares = idf / idf.sum(dtype=float)
        self._share_of: dict[int, float] = {}
        for word, weight in zip(words.tolist(), self.shares.tolist()):
            self._share_of[word] = self._share_of.get(word, 0.0) + weight

    def share_among(self, words: list[int]) -> float:
        return sum(self._share_of[word] for word in self._share_of.keys() & words)

    def share_in_order(self, words: np.ndarray) -> float:
        return round(common_subsequence_weight(self.words, self.shares, words), 6)


def _hash_ngrams(words: np.ndarray, n_words: int) -> np.ndarray:
    """Hash every n-gram of ``n_words`` consecutive words."""
    hashes = np.zeros(max(len(words) - n_words + 1, 0), np.uint64)
    for offset in range(n_words):
        hashes *= GOLDEN_RATIO_64
        hashes += words[offset : offset + len(hashes)]
    return hashes


class _NgramIndex:
    """An index of the items' n-grams of length ``n_words``."""

    def __init__(self, items: list[np.ndarray], n_words: int) -> None:
        self._n_words = n_words
        by_item = [np.unique(_hash_ngrams(words, n_words)) for words in items]
        hashes, (item_idx, _) = np.concatenate(by_item), expand_runs(
            np.array([*map(len, by_item)])
        )
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._owners = item_idx[order]
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[hashes >> 64 - _PREFILTER_BITS] = True

    def find(self, passages: Passages) -> list[tuple[int, int, int]]:
        """Return (text index, passage word offset, item index) for each matching n-gram."""
        hashes = _hash_ngrams(passages.words, self._n_words)
        offsets = passages.word_offsets
        starts = np.flatnonzero(self._sieve[hashes >> 64 - _PREFILTER_BITS])
        left = np.searchsorted(self._hashes, hashes[starts])
        hits, positions = expand_runs(
            np.searchsorted(self._hashes, hashes[starts], "right") - left
        )
        starts = starts[hits]
        items = self._owners[left[hits] + positions]
        texts = np.searchsorted(offsets, starts, "right") - 1
        matches = np.column_stack(
            [texts, starts - (starts - offsets[texts]) % STRIDE, items]
        )
        return [
            *map(tuple, matches[starts + self._n_words <= offsets[texts + 1]].tolist())
        ]


class BenchmarkBlock:
    """A subset of the benchmark items, with their passage embeddings."""

    def __init__(
        self, items: pa.Table, space: LatentSpace, thresholds: LeakThresholds
    ) -> None:
        self.space, self._thresholds = space, thresholds
        self._item_ids = items["item_id"].to_pylist()
        passages, answers = (
            Passages(items[name].combine_chunks()) for name in ("text", "answer")
        )
        self._vectors = np.vstack([vectors for _, vectors in space.embed(passages)])
        self._owners = passages.texts
        self._places = passages.first_words - passages.word_offsets[passages.texts]
        self._items = self._phrases(passages)
        words = [item.words for item in self._items]
        self._runs = _NgramIndex(
            words, max(thresholds.run_words, thresholds.item_words)
        )
        short_items = [
            seq if len(seq) < thresholds.run_words else seq[:0] for seq in words
        ]
        self._cues = _NgramIndex(short_items, _CUE_WORDS)
        self._answers = [
            answer if len(answer.words) else self._ending(item)
            for item, answer in zip(self._items, self._phrases(answers))
        ]

    def _phrases(self, passages: Passages) -> list[_WeightedPhrase]:
        offsets = passages.word_offsets[1:-1]
        idf = self.space.idf[passages.terms]
        return [
            *map(
                _WeightedPhrase,
                np.split(passages.words, offsets),
                np.split(idf, offsets),
            )
        ]

    @staticmethod
    def _ending(item: _WeightedPhrase) -> _WeightedPhrase:
        start = 2 * len(item.words) // 3
        return _WeightedPhrase(item.words[start:], item.shares[start:])

    def candidates(self, passages: Passages) -> np.ndarray:
        """Return the (passage, item) pairs where any item passage meets the cosine threshold."""
        rows, columns = self._close(passages)
        pairs, _ = count_values(rows * len(self._items) + self._owners[columns])
        return np.column_stack(np.divmod(pairs, len(self._items)))

    def _close(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return paired indices of document and item passages that meet the cosine threshold."""
        pairs = [np.zeros(0, np.int64)]
        for offset, vectors in self.space.embed(passages):
            hits = np.flatnonzero(vectors @ self._vectors.T >= self._thresholds.cosine)
            pairs.append(offset * len(self._vectors) + hits)
        return np.divmod(np.concatenate(pairs), len(self._vectors))

    def matches(self, texts: pa.Array) -> pa.Array:
        passages = Passages(texts)
        verbatim = set(self._runs.find(passages))
        ngram_hits = verbatim.union(self._cues.find(passages))
        candidates: dict[tuple[int, int, int], list[int]] = {
            key: [] for key in ngram_hits
        }
        rows, columns = self._close(passages)
        keys = passages.texts[rows], passages.first_words[rows], self._owners[columns]
        for *key, offset in np.column_stack([*keys, self._places[columns]]).tolist():
            candidates.setdefault(tuple(key), []).append(offset)

        best: list[dict[int, tuple[float, float]]] = [{} for _ in range(len(texts))]
        for (text, start, item), offsets in candidates.items():
            current_best = best[text].get(item, (0.0, 0.0))
            if current_best < (1.0, 1.0):
                margin = len(self._items[item].words) + len(self._answers[item].words)
                left = max(start - margin, passages.word_offsets[text])
                right = min(
                    start + PASSAGE_WORDS + margin, passages.word_offsets[text + 1]
                )
                context = passages.words[left:right]
                is_verbatim = (text, start, item) in verbatim
                if overlaps := self._leak(item, context, offsets, is_verbatim):
                    best[text][item] = max(current_best, overlaps)
        results = [
            [(self._item_ids[item], *leaks[item]) for item in leaks] for leaks in best
        ]
        return pa.array(results, pa.list_(_MATCH_TYPE))

    def _leak(
        self, item_idx: int, context: np.ndarray, offsets: list[int], is_verbatim: bool
    ) -> tuple[float, float] | None:
        """Return the item and answer overlaps if ``context`` leaks the item, otherwise None.

        ``offsets`` holds the start positions of the item passages that met the cosine threshold.
        """
        item = self._items[item_idx]
        words = context.tolist()
        cutoffs = self._thresholds
        if len(item.words) < cutoffs.item_words:
            return None
        is_excerpt = is_verbatim or any(
            self._has_passage(item, pos, context) for pos in offsets
        )
        # Unordered overlap is a cheap upper bound on ordered overlap.
        may_match = round(item.share_among(words), 6) >= min(
            cutoffs.paraphrase, cutoffs.quotation
        )
        if not (may_match or is_excerpt):
            return None
        overlap = item.share_in_order(context)
        answer_overlap = round(self._answers[item_idx].share_among(words), 6)
        is_paraphrase = (
            overlap >= cutoffs.paraphrase and answer_overlap >= cutoffs.answer
        )
        is_leak = is_excerpt or is_paraphrase or overlap >= cutoffs.quotation
        return (overlap, answer_overlap) if is_leak else None

    def _has_passage(
        self, item: _WeightedPhrase, offset: int, context: np.ndarray
    ) -> bool:
        """Check whether ``context`` meets the excerpt threshold for the passage at ``offset``.

        A short final passage is extended backwards to full length.
        """
        start = max(min(offset, len(item.words) - PASSAGE_WORDS), 0)
        words, weights = (
            arr[start : start + PASSAGE_WORDS] for arr in (item.words, item.shares)
        )
        min_weight = self._thresholds.excerpt * weights.sum()
        may_match = weights @ (words[:, None] == context).any(axis=1) >= min_weight
        return (
            may_match
            and common_subsequence_weight(words, weights, context) >= min_weight
        )


def find_leaks(docs: DataFrame, blocks: Iterable[BenchmarkBlock]) -> DataFrame:
    """Return each row's ``doc_id`` and ``matches``, the items leaked anywhere in its ``text``.

    Matches are sorted by ``item_id`` and report their best overlaps. Case and punctuation are
    ignored. Null or empty text has no matches.
    """
    leaks = (
        _find_leak_matches(docs, blocks)
        .groupBy("digest")
        .agg(F.collect_list("match").alias("matches"))
    )
    matches = F.coalesce(F.sort_array("matches"), F.array().cast(_MATCHES_SCHEMA))
    keys = docs.select("doc_id", _digest().alias("digest"))
    return keys.join(checkpoint(leaks), "digest", "left").select(
        "doc_id", matches.alias("matches")
    )


def drop_leaks(docs: DataFrame, blocks: Iterable[BenchmarkBlock]) -> DataFrame:
    """Drop the rows for which :func:`find_leaks` has a match, preserving all columns."""
    return KeyFilter(_find_leak_matches(docs, blocks).select("digest")).without(
        docs, _digest()
    )


def _digest() -> Column:
    """Build a row's join key. Including ``doc_id`` avoids skew from duplicate texts."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.unhex(F.sha2(F.concat(F.sha2(sanitize_text("text"), 256), doc_id), 256))


def _find_leak_matches(docs: DataFrame, blocks: Iterable[BenchmarkBlock]) -> DataFrame:
    """Return one (``digest``, ``match``) row per distinct document and leaked item."""

    def explode_matches(matches: Column) -> DataFrame:
        return docs.select(_digest().alias("digest"), F.explode(matches).alias("match"))

    dfs = [explode_matches(F.array().cast(_MATCHES_SCHEMA)).limit(0)]
    for block in blocks:
        dfs.append(
            checkpoint(
                explode_matches(
                    map_text("text", block.matches, _MATCHES_SCHEMA)
                ).distinct()
            )
        )
    return union_all(dfs)


def index_benchmark(
    benchmark: DataFrame,
    docs: DataFrame,
    answer: str | None = None,
    thresholds: LeakThresholds = LeakThresholds(),
    rank: int = 128,
    block_bytes: int = 500_000,
) -> Iterator[BenchmarkBlock]:
    """Index the benchmark items, given as ``item_id`` and ``text``, for matching against ``docs``.

    IDF is computed over all documents. Each block's latent space is fitted on all documents plus
    the block's items, with both sets given equal total weight. Null, empty and duplicate items are
    ignored.

    Args:
        answer: the name of the answer column. Items without an answer use their last third.
        rank: the number of latent dimensions.
        block_bytes: the approximate size of item text per latent space and broadcast.
    """
    answers = sanitize_text(answer) if answer else F.lit("")
    items = benchmark.select(
        F.col("item_id").cast("long"),
        sanitize_text("text").alias("text"),
        answers.alias("answer"),
    ).distinct()
    n_blocks = math.ceil(_count_bytes(items, "text", "answer") / block_bytes)
    items = items.withColumn(
        "block", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    )

    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    corpus = stash(encode_terms(texts.withColumn("n_bytes", F.octet_length("text"))))
    idf = compute_idf(corpus.select("terms"))
    corpus_bytes = corpus.agg(F.sum("n_bytes")).first()[0] or 1
    n_tasks = math.ceil(corpus_bytes / _BYTES_PER_TASK)

    for block_id in range(n_blocks):
        block = items.where(F.col("block") == block_id)
        table = block.toArrow().sort_by("item_id")
        if len(Passages(table["text"].combine_chunks())):
            weighted = corpus.withColumn(
                "weight", F.lit(table["text"].nbytes / corpus_bytes)
            )
            item_terms = encode_terms(
                block.select("text", F.lit(1.0).alias("weight")).coalesce(1)
            )
            training_df = weighted.unionByName(
                checkpoint(item_terms), allowMissingColumns=True
            )
            space = fit_latent_space(training_df, idf, rank, ridge=1, n_tasks=n_tasks)
            yield BenchmarkBlock(table, space, thresholds)


def _count_bytes(df: DataFrame, *columns: str) -> int:
    return df.agg(F.sum(F.octet_length(F.concat(*columns)))).first()[0] or 0
