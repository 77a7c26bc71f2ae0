import random
import tracemalloc
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cabcarbon.frames import create_small_dataframe
from cabcarbon.llm.decontamination import (
    common_subsequence_weight,
    find_leaks,
    index_benchmark,
)
from cabcarbon.llm.latent import N_TERMS, Passages, fit_latent_space
from cabcarbon.llm.queries import read_corpus_table
from tests.llm.corpus import (
    documents,
    replace_words,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def find_contamination_ids(spark, items, rows, **settings):
    benchmark = with_conflicting_columns(
        create_small_dataframe(spark, items, "item_id long, text string, reply string")
    )
    docs = documents(spark, rows)
    leaks_df = find_leaks(
        docs, index_benchmark(benchmark, docs, answer="reply", **settings)
    )
    sorted_df = leaks_df.orderBy(F.asc_nulls_last("doc_id")).select("matches.item_id")
    return [ids for (ids,) in sorted_df.collect()]


def test_common_subsequence_weight_matches_recursive_definition():
    rng = np.random.default_rng(0)
    for _ in range(30):
        words, other_words, weights = (
            rng.integers(4, size=9),
            rng.integers(5, size=14),
            rng.random(9),
        )

        @cache
        def max_weight(i, j):
            if i == len(words) or j == len(other_words):
                return 0
            match_weight = (
                weights[i] + max_weight(i + 1, j + 1)
                if words[i] == other_words[j]
                else 0
            )
            return max(match_weight, max_weight(i + 1, j), max_weight(i, j + 1))

        assert common_subsequence_weight(words, weights, other_words) == pytest.approx(
            max_weight(0, 0)
        )


def test_randomised_svd_matches_exact_svd_on_small_input(spark):
    texts = [generate_text(seed, 20) for seed in range(12)]
    idf = np.ones(N_TERMS, np.float32)
    weighted_df = documents(spark, enumerate(texts)).select(
        "text", F.lit(1.0).alias("weight")
    )
    matrix = Passages(pa.array(texts)).tf_idf(idf)
    approx_u = matrix @ fit_latent_space(weighted_df, idf, rank=5).term_vectors
    exact_u = np.linalg.svd(matrix.dense_columns(0, N_TERMS), full_matrices=False)[0][
        :, :5
    ]
    np.testing.assert_allclose(approx_u @ approx_u.T, exact_u @ exact_u.T, atol=1e-3)


@pytest.mark.parametrize("block_bytes", [4_000, 500_000])
def test_detects_quotations_and_paraphrases_without_false_positives(spark, block_bytes):
    items = [
        (i, generate_text(100 + i, 12 + 2 * i), generate_text(200 + i, 4))
        for i in range(24)
    ]
    _, question, reply = items[14]
    paraphrase = replace_words(
        question, [position for position in range(40) if position % 10 >= 5]
    )
    expected_by_snippet = {
        items[0][1]: [0],
        items[5][1].upper().replace(" ", ", "): [5],
        replace_words(items[20][1], range(3, 52, 7)): [20],
        f"{items[9][1]} {items[2][1]}": [2, 9],
        f"{paraphrase} {reply}": [14],
        paraphrase: [],
        reply: [],
        " ".join(random.Random(0).sample(question.split(), 40)): [],
        "Yes": [],
    }
    texts = [
        f"{generate_text(i, 30 + i)} {text} {generate_text(50 + i)}"
        for i, text in enumerate(expected_by_snippet)
    ]
    texts += [
        f"{generate_text(1, 170_000)} {items[3][1]}",
        *(generate_text(seed) for seed in range(300, 400)),
    ]
    edge_case_items = [items[0], (90, None, None), (91, "", None), (92, "Yes", None)]
    rows = list(enumerate(texts)) + build_edge_case_rows()
    actual = find_contamination_ids(
        spark, items + edge_case_items, rows, block_bytes=block_bytes
    )
    assert actual[: len(expected_by_snippet) + 1] == [
        *expected_by_snippet.values(),
        [3],
    ]
    assert len(actual) == len(rows) and not any(actual[len(expected_by_snippet) + 1 :])


def test_detects_excerpts_of_long_items(spark):
    items = [(i, generate_text(100 + i, 300), None) for i in range(8)]

    def get_excerpt(item_index, start, n_words):
        return " ".join(items[item_index][1].split()[start : start + n_words])

    expected_by_snippet = {
        get_excerpt(0, 0, 150): [0],
        get_excerpt(1, 0, 25): [1],
        get_excerpt(2, 131, 13): [2],
        get_excerpt(3, 287, 13): [3],
        replace_words(get_excerpt(4, 100, 60), range(5, 60, 11)): [4],
        get_excerpt(5, 131, 12): [],
        " ".join(reversed(get_excerpt(6, 100, 60).split())): [],
    }
    texts = [
        f"{generate_text(i, 30 + i)} {text} {generate_text(50 + i)}"
        for i, text in enumerate(expected_by_snippet)
    ]
    clean_texts = [get_excerpt(7, start, 10) for start in range(0, 300, 10)]
    clean_texts += [generate_text(seed) for seed in range(300, 400)]
    actual = find_contamination_ids(spark, items, enumerate(texts + clean_texts))
    assert actual == [*expected_by_snippet.values()] + [[]] * len(clean_texts)


def test_detects_short_items_in_full_block_when_corpus_exceeds_sample(spark):
    # Most documents contain these words in reverse order, which gives them a low IDF weight.
    common_words = "what is it all good for".split()
    short_texts = [generate_text(10_000 + i, 6 + i % 7) for i in range(210)] + [
        " ".join(common_words)
    ]
    long_texts = [generate_text(20_000 + i, 40) for i in range(1_650)]
    items = [(i, text, None) for i, text in enumerate(short_texts + long_texts)]
    texts = [
        f"{generate_text(i, 30 + i % 12)} {text} {generate_text(500 + i)}"
        for i, text in enumerate(short_texts)
    ]
    clean_texts = [
        " ".join([generate_text(30_000 + i, 40), *reversed(common_words)])
        for i in range(2_300)
    ]
    actual = find_contamination_ids(spark, items, enumerate(texts + clean_texts))
    assert actual == [[i] for i in range(len(short_texts))] + [[]] * len(clean_texts)


def test_detects_leaks_when_corpus_only_contains_copies_of_one_item(spark):
    assert (
        find_contamination_ids(
            spark, [(None, generate_text(1), None)], [(1, generate_text(1))] * 3
        )
        == [[None]] * 3
    )


def test_rows_with_duplicate_id_or_text_are_matched_independently(spark):
    rows = [
        (1, generate_text(1)),
        (1, generate_text(2)),
        (2, generate_text(1)),
        (None, generate_text(1)),
        (None, None),
    ]
    assert sorted(
        find_contamination_ids(spark, [(7, generate_text(1), None)], rows)
    ) == [[], [], [7], [7], [7]]


def test_empty_benchmark_returns_no_leaks(spark):
    assert find_contamination_ids(spark, [], [(1, generate_text(1))]) == [[]]


def test_candidates_have_high_recall_against_brute_force_cosine(spark, medium_data):
    tables = [
        read_corpus_table(spark, medium_data, name)
        for name in ("benchmark", "documents")
    ]
    (block,) = index_benchmark(*tables)
    items, passages = (
        Passages(
            pq.read_table(f"{medium_data}/{name}.parquet")["text"].combine_chunks()
        )
        for name in ("benchmark", "documents")
    )
    item_vectors = items.tf_idf(block.space.idf).dense_columns(0, N_TERMS).T.copy()
    rows, columns = np.nonzero(passages.tf_idf(block.space.idf) @ item_vectors >= 0.5)
    expected_pairs = set(zip(rows, items.texts[columns]))
    candidate_pairs = set(map(tuple, block.candidates(passages)))
    assert len(expected_pairs & candidate_pairs) >= 0.95 * len(expected_pairs) > 50
    assert len(candidate_pairs) < 0.2 * len(passages)


def test_latent_space_is_fitted_on_all_documents(spark):
    texts = [f"topic{i}" for i in range(2_500)]
    benchmark = create_small_dataframe(
        spark, [(1, generate_text(1))], "item_id long, text string"
    )
    (block,) = index_benchmark(benchmark, documents(spark, enumerate(texts)))
    assert block.space.term_vectors[Passages(pa.array(texts)).terms].any(axis=1).all()


def test_fit_keeps_only_one_copy_of_basis_in_memory(spark):
    docs = documents(spark, [(seed, generate_text(seed)) for seed in range(50)])
    weighted_df = docs.select("text", F.lit(1.0).alias("weight"))
    tracemalloc.start()
    try:
        space = fit_latent_space(weighted_df, np.ones(N_TERMS, np.float32), rank=128)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.6 * space.term_vectors.nbytes
