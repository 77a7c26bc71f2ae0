"""A class-based bigram language model (Brown et al., 1992) for scoring documents.

A text's tokens are its words, with A to Z lower-cased, followed by one end token. A token's
probability is P(class | previous class) * P(token | class).

The vocabulary is a Spark table with every training word's exact count, and every word in it is
clustered by its own bigrams. Only out-of-vocabulary (OOV) words get their class from their
three-byte suffix. The word-ID-to-class mapping is broadcast, along with the strings and counts of
the frequent words, which are the hot keys. Rare words are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.llm.arrays import (
    binary_array,
    read_at_byte_offsets,
    list_array,
    mix64,
    sizes_to_offsets,
    struct_array,
    to_utf8_buffers,
)
from cabcarbon.llm.tasks import map_text, iter_batch_slices, sanitize_text
from cabcarbon.llm.word_bigrams import BOUNDARY_TOKEN, WordBigrams, pack
from cabcarbon.llm.word_classes import (
    count_class_bigrams,
    cluster_by_exchange,
    optimize_word_classes,
)
from cabcarbon.llm.words import Words, split_words
from cabcarbon.session import freeing_shuffles, share, ship_package, stash, stashed

_N_POOLS = 512
_ENDING_BYTES = 3
_LONGEST_HELD_WORD = 64
_BUCKETS_PER_POOL = 16
_SLICES_PER_CHUNK = 6
_HASHED_WORDS_PER_TASK = 250_000
_CHUNKS = "tokens binary, word array<binary>, pool array<int>, n array<long>"


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts))


def _assign_suffix_pools(words: Words) -> np.ndarray:
    """Hash each word's suffix to a pool ID from 1 to ``_N_POOLS``."""
    lengths = np.minimum(words.ends - words.starts, _ENDING_BYTES)
    suffixes = (
        read_at_byte_offsets(words.data, "<u4")[words.ends - lengths]
        & (1 << 8 * lengths) - 1
    )
    return 1 + (mix64(suffixes.view(np.uint64)) % _N_POOLS).astype(np.int32)


def _lookup_word_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or ``len(vocabulary)`` if it is missing."""
    return pc.index_in(words, vocabulary).fill_null(len(vocabulary)).to_numpy()


def _join_vocabulary(
    words: DataFrame, vocabulary: DataFrame, n_words: int
) -> DataFrame:
    """Join on ``word``, using a shuffle hash join if each vocabulary partition fits in memory."""
    n_partitions = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fits_in_memory = n_words <= n_partitions * _HASHED_WORDS_PER_TASK
    return words.join(
        vocabulary.hint("shuffle_hash") if fits_in_memory else vocabulary, "word"
    )


@dataclass(frozen=True)
class _BroadcastModel:
    """The part of the model that is broadcast to tasks.

    ``steps[a, b]`` is the log10 transition probability from class ``a`` to ``b``, minus the log10
    smoothed token count of ``b``. Adding a token's log10 smoothed count gives its log probability.
    ``classes`` holds the classes of the boundary token, each pool's OOV words, and ``words``.
    """

    words: pa.Array
    log_counts: np.ndarray
    classes: np.ndarray
    steps: np.ndarray

    SCORES = """struct<
        n_words: long, held_sum: double, classes: binary,
        rare: array<struct<place: int, word: binary>>
    >"""

    def score(self, texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        strings = words.strings()
        ranks = _lookup_word_indices(strings, self.words)
        is_rare = ranks == len(self.words)
        text_indices = words.owners()
        classes = self.classes[
            np.where(is_rare, _assign_suffix_pools(words), 1 + _N_POOLS + ranks)
        ]
        rare_indices = np.flatnonzero(is_rare)
        positions = (rare_indices - words.offsets[text_indices[rare_indices]]).astype(
            np.int32
        )
        rare_words = struct_array(place=positions, word=strings.take(rare_indices))
        log_counts = np.append(self.log_counts, 0)[ranks]
        return struct_array(
            n_words=words.per_text(),
            held_sum=np.bincount(text_indices, log_counts, len(texts)).astype(float),
            classes=binary_array(
                classes.view(np.uint8), words.offsets * classes.itemsize
            ),
            rare=list_array(np.searchsorted(rare_indices, words.offsets), rare_words),
        )


@dataclass(frozen=True)
class ClassLanguageModel:
    """A trained class-based bigram model.

    ``vocabulary`` holds each ``word``, its count ``n``, and its index ``number`` into ``classes``.
    The totals include end tokens.
    """

    vocabulary: DataFrame
    classes: np.ndarray
    held: _BroadcastModel
    n_texts: int
    n_tokens: int
    n_types: int
    smoothing: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row's full ``text``. Null is treated as empty, leaving only the end token.

        Returns:
            One row per input row, including duplicates: ``doc_id``; ``n_tokens``; ``n_known``, the
            number of tokens seen in training; ``score``, the log10 probability of the text;
            ``perplexity``; and ``unigram_score``, the log10 probability under the same counts
            without classes.
        """
        partial_scores = map_text(
            "text", self.held.score, _BroadcastModel.SCORES
        ).alias("partial")
        # Materialize the row IDs so that a task retry cannot assign different ones.
        row_id = F.monotonically_increasing_id().alias("row")
        texts = stash(
            docs.select("doc_id", partial_scores).select(row_id, "doc_id", "partial.*")
        )
        rare_words = texts.select("row", F.inline("rare"))
        rare_stats = (
            _join_vocabulary(rare_words, self.vocabulary, self.n_types)
            .groupBy("row")
            .agg(
                F.count("*").alias("n_found"),
                F.sum(F.log10(F.col("n") + self.smoothing)).alias("found_sum"),
                F.collect_list(F.struct("place", "number")).alias("found"),
            )
        )

        n_tokens = F.col("n_words") + 1
        n_oov = F.col("n_rare") - F.zeroifnull("n_found")
        log_counts = (
            F.col("held_sum")
            + F.zeroifnull("found_sum")
            + n_oov * np.log10(self.smoothing)
            + np.log10(self.n_texts + self.smoothing)
        )
        log_total = np.log10(self.n_tokens + self.smoothing * (self.n_types + 1))
        score = log_counts + F.col("class_sum")
        joined = texts.withColumn("n_rare", F.size("rare.place")).join(
            rare_stats, "row", "left"
        )
        return joined.withColumn("class_sum", self._class_sum()).select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (F.col("n_words") - n_oov + int(self.n_texts > 0)).alias("n_known"),
            score.alias("score"),
            F.pow(10.0, -score / n_tokens).alias("perplexity"),
            (log_counts - n_tokens * log_total).alias("unigram_score"),
        )

    def _class_sum(self) -> Column:
        """Sum transition scores over ``classes``, using the trained classes of ``found`` words."""
        broadcast = share(self.vocabulary.sparkSession, (self.classes, self.held.steps))

        @F.arrow_udf("double")
        def sum_transition_scores(
            initial_classes: pa.Array, found: pa.Array
        ) -> pa.Array:
            classes, transition_scores = broadcast.value
            data, byte_offsets = to_utf8_buffers(initial_classes)
            offsets = byte_offsets // classes.itemsize
            word_classes = data.copy().view(classes.dtype)
            known_words = found.flatten()
            base_offsets = np.repeat(
                offsets[:-1], found.value_lengths().fill_null(0).to_numpy()
            )
            positions, word_ids = (field.to_numpy() for field in known_words.flatten())
            word_classes[base_offsets + positions] = classes[word_ids]
            tokens = np.insert(word_classes, offsets[1:], BOUNDARY_TOKEN)
            starts = offsets[:-1] + np.arange(len(initial_classes))
            return pa.array(
                np.add.reduceat(transition_scores[np.roll(tokens, 1), tokens], starts)
            )

        return sum_transition_scores("classes", "found")


def train_class_model(
    docs: DataFrame,
    n_classes: int = 48,
    n_seed_words: int = 1_000,
    max_held_words: int = 100_000,
    smoothing: float = 0.5,
    tolerance: float = 1e-3,
) -> ClassLanguageModel:
    """Count and cluster the words of every row's ``text``. Duplicate rows are all counted.

    With empty input, all words are OOV and all classes are equally likely.

    Args:
        n_classes: the number of word classes.
        n_seed_words: the number of frequent words clustered first, with the rest pooled by
            suffix. This only initializes exchange clustering over the full vocabulary.
        max_held_words: the maximum number of words whose counts are broadcast.
        smoothing: the pseudocount added to each word, and to one OOV word per class.
        tolerance: the convergence threshold on the log-likelihood gain per token. With 0,
            iteration continues until no word has a better class.
    """
    ship_package(docs.sparkSession)
    with freeing_shuffles(docs.sparkSession):
        vocabulary, pool_sizes, bigrams = _count_words_and_bigrams(docs)

    top_words = _get_most_frequent_words(vocabulary, max(max_held_words, n_seed_words))
    top_ids = top_words["number"].to_numpy()
    initial_classes = _initialize_classes(
        bigrams, pool_sizes, top_ids[:n_seed_words], n_classes
    )
    classes, transitions = optimize_word_classes(
        bigrams, initial_classes, n_classes, tolerance
    )

    pools = np.split(classes[1:], np.cumsum(pool_sizes)[:-1])
    pool_class_counts = np.array(
        [np.bincount(pool, minlength=n_classes + 1) for pool in pools]
    )
    n_words = pool_class_counts.sum(axis=0)
    # OOV words get their suffix pool's most common class, falling back to the most common overall.
    oov_classes = 1 + (pool_class_counts + n_words / len(classes))[:, 1:].argmax(axis=1)
    # Each class has one extra entry: an OOV word, or the end token for the boundary class.
    smoothed_sizes = transitions.sum(axis=0) + smoothing * (n_words + 1)
    broadcast_model = _BroadcastModel(
        top_words["word"].combine_chunks(),
        np.log10(top_words["n"].to_numpy() + smoothing),
        np.concatenate([[BOUNDARY_TOKEN], oov_classes, classes[top_ids]]).astype(
            classes.dtype
        ),
        np.log10(_smooth_witten_bell(transitions) / smoothed_sizes),
    )
    n_texts = int(transitions[BOUNDARY_TOKEN].sum())
    n_tokens = int(transitions.sum())
    n_types = int(n_words.sum()) + (n_texts > 0)
    return ClassLanguageModel(
        vocabulary, classes, broadcast_model, n_texts, n_tokens, n_types, smoothing
    )


def _count_words_and_bigrams(
    docs: DataFrame,
) -> tuple[DataFrame, list[int], WordBigrams]:
    """Return the vocabulary with word IDs, the size of each suffix pool, and the word bigrams."""
    encoded = docs.select(sanitize_text("text").alias("text")).mapInArrow(
        _encode_chunks, _CHUNKS
    )
    with stashed(
        encoded.withColumn("chunk", F.monotonically_increasing_id())
    ) as chunks:
        chunk_counts = chunks.select(F.inline(F.arrays_zip("word", "pool", "n")))
        with stashed(
            chunk_counts.groupBy("word", "pool").agg(F.sum("n").alias("n"))
        ) as totals:
            vocabulary, pool_sizes, n_tokens = _assign_word_ids(totals)
        codes = chunks.select("chunk", F.posexplode("word").alias("place", "word"))
        joined = _join_vocabulary(codes, vocabulary, sum(pool_sizes))
        word_ids = joined.selectExpr("chunk", "place + 1 AS code", "number")
        bigrams = WordBigrams(
            chunks.select("chunk", "tokens"), word_ids, sum(pool_sizes), n_tokens
        )
    return vocabulary, pool_sizes, bigrams


def _encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each chunk of text as one row of distinct words and 1-based token codes."""
    for batch in batches:
        slices = list(iter_batch_slices(batch["text"]))
        for start in range(0, len(slices), _SLICES_PER_CHUNK):
            chunk_slices = slices[start : start + _SLICES_PER_CHUNK]
            words = _tokenize(
                batch["text"][chunk_slices[0].start : chunk_slices[-1].stop]
            )
            encoded = words.strings().dictionary_encode()
            indices = encoded.indices.to_numpy()
            dictionary = encoded.dictionary
            pools = np.zeros(len(dictionary), np.int32)
            pools[indices] = _assign_suffix_pools(words)
            fields = {"word": dictionary, "pool": pools, "n": np.bincount(indices)}
            lists = {
                name: list_array([0, len(pools)], values)
                for name, values in fields.items()
            }
            tokens = np.insert(indices + 1, words.offsets[1:], BOUNDARY_TOKEN)
            yield pa.record_batch({"tokens": [pack(tokens)], **lists})


def _assign_word_ids(words: DataFrame) -> tuple[DataFrame, list[int], int]:
    """Return the words with 1-based IDs in pool order, the pool sizes, and the total count."""
    salt = F.pmod(F.xxhash64("word"), F.lit(_BUCKETS_PER_POOL))
    bucketed = words.withColumn(
        "bucket", (F.col("pool") - 1) * _BUCKETS_PER_POOL + salt
    )
    totals = bucketed.groupBy("bucket").agg(F.count("*"), F.sum("n")).toArrow()
    buckets, n_words, n_tokens = (column.to_numpy() for column in totals)
    sizes = np.zeros(_N_POOLS * _BUCKETS_PER_POOL, np.int64)
    sizes[buckets] = n_words
    offsets = pa.table(
        {"bucket": np.arange(len(sizes)), "offset": sizes_to_offsets(sizes)[:-1]}
    )
    joined = bucketed.join(
        F.broadcast(words.sparkSession.createDataFrame(offsets)), "bucket"
    )
    word_id = F.col("offset") + F.row_number().over(
        Window.partitionBy("bucket").orderBy("word")
    )
    vocabulary = stash(joined.select("word", "n", word_id.alias("number")))
    return (
        vocabulary,
        sizes.reshape(_N_POOLS, -1).sum(axis=1).tolist(),
        int(n_tokens.sum()),
    )


def _initialize_classes(
    bigrams: WordBigrams, pool_sizes: list[int], seed_words: np.ndarray, n_classes: int
) -> np.ndarray:
    """Assign initial classes by clustering the seed words and the suffix pools of the rest."""
    n_units = 1 + _N_POOLS + len(seed_words)
    units = np.arange(1 + _N_POOLS, dtype=np.min_scalar_type(n_units)).repeat(
        [1, *pool_sizes]
    )
    units[seed_words] = np.arange(1 + _N_POOLS, n_units)
    classes = cluster_by_exchange(
        count_class_bigrams(bigrams, units, n_units), n_classes
    )
    return classes.astype(np.min_scalar_type(n_classes))[units]


def _get_most_frequent_words(vocabulary: DataFrame, n_words: int) -> pa.Table:
    """Return the top short words by frequency, using a count histogram to prefilter the sort."""
    short_words = vocabulary.where(F.length("word") <= _LONGEST_HELD_WORD)
    count_bin = F.floor(F.log2("n"))
    min_bin = n_selected = 0
    for min_bin, size in sorted(
        short_words.groupBy(count_bin).count().collect(), reverse=True
    ):
        n_selected += size
        if n_selected >= n_words:
            break
    return (
        short_words.where(count_bin >= min_bin)
        .orderBy(F.desc("n"), "word")
        .limit(n_words)
        .toArrow()
    )


def _smooth_witten_bell(transitions: np.ndarray) -> np.ndarray:
    """Normalize rows to probabilities. More distinct successors give the prior more weight."""
    prior = (transitions.sum(axis=0) + 1) / (transitions.sum() + len(transitions))
    weights = np.count_nonzero(transitions, axis=1, keepdims=True) + 1
    return (transitions + weights * prior) / (
        transitions.sum(axis=1, keepdims=True) + weights
    )
