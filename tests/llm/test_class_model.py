import math
import random
import re
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest

from cabcarbon.llm import class_model, word_classes
from cabcarbon.llm.class_model import train_class_model
from cabcarbon.llm.word_bigrams import pack, unpack
from cabcarbon.llm.word_classes import class_bigrams, cluster_by_exchange
from cabcarbon.session import shared_folder
from tests.llm.corpus import documents, build_edge_case_rows, generate_text

GRAMMAR = [
    ["the", "a", "one"],
    ["cat", "dog", "hen", "fox"],
    ["sees", "likes", "fears"],
]


def generate_sentence(seed, n_words=30):
    rng = random.Random(seed)
    return " ".join(rng.choice(GRAMMAR[position % 3]) for position in range(n_words))


def tokens(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]


def compute_log_likelihood(bigrams, classes):
    counts = class_bigrams(bigrams, classes, classes.max() + 1)
    nonzero_counts = counts[counts > 0]
    class_totals = counts.sum(axis=1).clip(min=1)
    return (nonzero_counts * np.log(nonzero_counts)).sum() - 2 * (
        class_totals * np.log(class_totals)
    ).sum()


def test_exchange_clustering_reaches_local_optimum():
    token_ids = np.random.default_rng(0).integers(15, size=600)
    bigrams = np.zeros((15, 15))
    np.add.at(bigrams, (token_ids, np.roll(token_ids, 1)), 1)
    classes = cluster_by_exchange(bigrams, 4, max_sweeps=100)
    assert classes[0] == 0 and classes[1:].min() > 0
    for word_id in range(1, 15):
        for target_class in range(1, 5):
            trial_classes = np.where(np.arange(15) == word_id, target_class, classes)
            assert (
                compute_log_likelihood(bigrams, trial_classes)
                <= compute_log_likelihood(bigrams, classes) + 1e-9
            )


def test_classes_capture_word_order(spark):
    model = train_class_model(
        documents(spark, [(i, generate_sentence(i)) for i in range(200)]), n_classes=3
    )
    class_by_word = dict(zip(model.held.words.to_pylist(), model.held.classes[-10:]))
    assert sorted(
        len({class_by_word[word.encode()] for word in category}) for category in GRAMMAR
    ) == [1, 1, 1]

    reversed_text = " ".join(reversed(generate_sentence(999).split()))
    scored_df = model.score(
        documents(spark, [(1, generate_sentence(999)), (2, reversed_text)])
    )
    original_row, reversed_row = sorted(scored_df.collect())
    assert original_row.unigram_score == pytest.approx(reversed_row.unigram_score)
    assert reversed_row.score < original_row.unigram_score < original_row.score
    # Ten choices among 3, 4 and 3 words, and the probability of ending after any of the ten verbs.
    assert original_row.score == pytest.approx(
        math.log10(36.0**-10 * 0.9**9 * 0.1), abs=0.3
    )
    assert original_row.perplexity == pytest.approx(10 ** (-original_row.score / 31))


def test_counts_match_brute_force_regardless_of_max_held_words(spark):
    train_rows = (
        [(i, generate_text(i)) for i in range(60)]
        + [(60, "É é A a " + "y" * 99)]
        + build_edge_case_rows()
    )
    eval_rows = train_rows[50:] + [
        (70, generate_text(70, 50, "east")),
        (71, "É\x1cé\x0bA " + "Y" * 99),
    ]
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def log_probability(token):
        return math.log10((counts[token] + 0.5) / smoothed_total)

    expected = sorted(
        (
            len(doc_tokens),
            sum(t in counts for t in doc_tokens),
            sum(map(log_probability, doc_tokens)),
        )
        for doc_tokens in (tokens(text) for _, text in eval_rows)
    )
    scores = []
    for max_held_words in (5, 100_000):
        model = train_class_model(
            documents(spark, train_rows), 4, 5, max_held_words=max_held_words
        )
        scored_rows = model.score(documents(spark, eval_rows)).collect()
        assert (model.n_tokens, model.n_types) == (counts.total(), len(counts))
        actual = sorted(
            (row.n_tokens, row.n_known, row.unigram_score) for row in scored_rows
        )
        np.testing.assert_allclose(actual, expected, rtol=1e-10)
        scores.append(sorted(row.score for row in scored_rows))
    assert scores[0] == pytest.approx(scores[1]) and max(scores[0]) < 0


def test_rare_words_with_same_suffix_are_distinguished_by_context(spark):
    texts = [f"the noun{i}ion will verb{i}ion" for i in range(1_200)]
    model = train_class_model(
        documents(spark, enumerate(texts * 2)), 4, max_held_words=10
    )
    eval_texts = ["the noun999ion will verb999ion", "the verb999ion will noun999ion"]
    original_row, swapped_row = sorted(
        model.score(documents(spark, enumerate(eval_texts))).collect()
    )
    assert original_row.score == pytest.approx(math.log10(1_200.0**-2), abs=0.01)
    assert swapped_row.score < original_row.score - 5


def test_trained_classes_are_locally_optimal_and_used_for_scoring(spark, monkeypatch):
    monkeypatch.setattr("cabcarbon.llm.word_bigrams.TOKENS_PER_SHARD", 100)
    rng = random.Random(0)
    words = [f"w{i}ion" for i in range(14)]
    texts = [" ".join(rng.choices(words, range(1, 15), k=size)) for size in range(25)]
    docs = documents(spark, enumerate(texts)).repartition(3)
    model = train_class_model(docs, 3, 2, max_held_words=2, tolerance=0)
    id_by_word = {None: 0} | dict(model.vocabulary.select("word", "number").collect())
    sequences = [
        np.array([id_by_word[token] for token in tokens(text)]) for text in texts
    ]
    bigrams = np.zeros((15, 15))
    classes = model.classes
    for token_ids in sequences:
        np.add.at(bigrams, (np.roll(token_ids, 1), token_ids), 1)
    for word_id in range(1, 15):
        for target_class in range(1, 4):
            trial_classes = np.where(np.arange(15) == word_id, target_class, classes)
            assert (
                compute_log_likelihood(bigrams, trial_classes)
                <= compute_log_likelihood(bigrams, classes) + 1e-9
            )

    counts = class_bigrams(bigrams, classes, 4)
    smoothed_word_counts = bigrams.sum(axis=0) + 0.5
    backoff_weights = (counts > 0).sum(axis=1, keepdims=True) + 1
    transition_probs = counts + backoff_weights * (counts.sum(axis=0) + 1) / (
        counts.sum() + 4
    )
    transition_probs /= transition_probs.sum(axis=1, keepdims=True)
    emission_probs = smoothed_word_counts / (
        np.bincount(classes, smoothed_word_counts)[classes] + 0.5 * (classes > 0)
    )
    for row, token_ids in zip(
        sorted(model.score(docs).collect()), sequences, strict=True
    ):
        token_probs = (
            transition_probs[classes[np.roll(token_ids, 1)], classes[token_ids]]
            * emission_probs[token_ids]
        )
        assert row.score == pytest.approx(np.log10(token_probs).sum())


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    (row,) = (
        train_class_model(documents(spark, []))
        .score(documents(spark, [(1, "a b")]))
        .collect()
    )
    assert (row.n_tokens, row.n_known, row.unigram_score) == (3, 0, pytest.approx(0))
    assert -math.inf < row.score < 0


def test_training_leaves_no_corpus_copy_in_shared_folder(spark, monkeypatch, tmp_path):
    shared_folder(spark)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    # Other sessions may write to the real shared folder concurrently.
    monkeypatch.setattr("cabcarbon.session.shared_folder", lambda _: str(tmp_path))

    def list_part_files():
        return {*checkpoint_dir.rglob("part-*"), *tmp_path.rglob("part-*")}

    files_before = list_part_files()
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcdefghijklmnop", k=20_000)) for _ in range(20)]
    model = train_class_model(documents(spark, enumerate(texts)), 3)
    leftover_bytes = sum(
        path.stat().st_size for path in list_part_files() - files_before
    )
    # Any copy of this corpus would need at least four bits per token.
    assert leftover_bytes < model.n_tokens / 4


def test_exchange_passes_do_not_recount_all_bigrams(spark, monkeypatch):
    count_spy = Mock(wraps=word_classes.count_class_bigrams)
    for module in (class_model, word_classes):
        monkeypatch.setattr(module, "count_class_bigrams", count_spy)
    texts = [f"the noun{i}ion will verb{i}ion" for i in range(8)]
    train_class_model(documents(spark, enumerate(texts)), 4, n_seed_words=2)
    # Once for the seed words and pools, and once for the exchange algorithm's initial classes.
    assert count_spy.call_count == 2


def test_move_trial_class_bigrams_match_full_recount(spark, monkeypatch):
    monkeypatch.setattr("cabcarbon.llm.word_bigrams.TOKENS_PER_SHARD", 40)
    rng = random.Random(0)
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(rng.choices(words, k=size)) for size in range(40)]
    vocabulary, _, bigram_shards = class_model._count_words_and_bigrams(
        documents(spark, enumerate(texts))
    )
    id_by_word = {None: 0} | dict(vocabulary.select("word", "number").collect())
    token_ids = np.array(
        [id_by_word[token] for text in texts for token in tokens(text)]
    )
    bigrams = np.zeros((41, 41))
    np_rng = np.random.default_rng(0)
    np.add.at(bigrams, (np.roll(token_ids, 1), token_ids), 1)
    old_classes, new_classes = np.insert(
        np_rng.integers(1, 5, (2, 40), np.uint8), 0, 0, axis=1
    )
    candidate_ids = 1 + np_rng.permutation(40)[:35]
    trials = dict(
        word_classes._generate_move_trials(
            bigram_shards,
            old_classes,
            class_bigrams(bigrams, old_classes, 5),
            new_classes,
            candidate_ids,
        )
    )
    for n_moved in (35, 17, 8, 4, 2, 1):
        trial_classes = np.where(
            np.isin(np.arange(41), candidate_ids[:n_moved]), new_classes, old_classes
        )
        np.testing.assert_array_equal(
            trials[n_moved], class_bigrams(bigrams, trial_classes, 5)
        )


@pytest.mark.parametrize("n_tokens", [40, 400, 20_000])
@pytest.mark.parametrize("n_sweeps", [0, 1, 100])
def test_gain_bounds_prune_only_words_with_no_improving_move(n_tokens, n_sweeps):
    samples = np.random.default_rng(n_tokens).zipf(1.3, n_tokens) % 150
    # As in real text, many of the words occur only once.
    samples[::200] = 150 + np.arange(len(samples[::200]))
    _, token_ids, word_counts = np.unique(
        samples, return_inverse=True, return_counts=True
    )
    bigrams = np.zeros((len(word_counts), len(word_counts)))
    np.add.at(bigrams, (np.roll(token_ids, 1), token_ids), 1)
    classes = cluster_by_exchange(bigrams, 4, n_sweeps)
    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    membership = np.eye(5)[classes]
    contexts = np.hstack([off_diagonal @ membership, off_diagonal.T @ membership])
    bounds = word_classes._GainBounds(class_bigrams(bigrams, classes, 5))
    n_pruned = 0
    for word_id in range(1, len(word_counts)):
        word_stats = (
            values[[word_id]]
            for values in (contexts, bigrams.diagonal(), classes, word_counts)
        )
        if not bounds.may_gain(*word_stats)[0]:
            n_pruned += 1
            for target_class in range(1, 5):
                trial_classes = np.where(
                    np.arange(len(word_counts)) == word_id, target_class, classes
                )
                assert (
                    compute_log_likelihood(bigrams, trial_classes)
                    <= compute_log_likelihood(bigrams, classes) + 1e-9
                )
    if (n_tokens, n_sweeps) == (20_000, 100):
        assert n_pruned > len(word_counts) / 4


@pytest.mark.parametrize("largest", [0, 255, 256, 65_536, 2**32 - 1, 2**32, 2**62])
def test_pack_round_trips_across_integer_widths(largest):
    values = [0, largest, largest // 3]
    assert unpack(pack(np.array(values))).tolist() == values
