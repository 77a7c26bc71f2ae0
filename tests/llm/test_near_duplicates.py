import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabcarbon.frames import create_small_dataframe
from cabcarbon.llm import near_duplicates
from cabcarbon.llm.arrays import mix64
from cabcarbon.llm.components import connected_components
from cabcarbon.llm.near_duplicates import find_near_duplicate_groups
from cabcarbon.llm.sketches import SimilarityConfig, compute_similarity_sketches
from tests.llm.corpus import (
    documents,
    replace_words,
    build_edge_case_rows,
    generate_text,
)


def find_connected_components(edges):
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def find_near_duplicates_brute_force(rows, similarity):
    def extract_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - similarity.shingle_words + 1, bool(words)))
        return {tuple(words[i : i + similarity.shingle_words]) for i in starts}

    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    roots = find_connected_components(
        (i, j)
        for (i, a), (j, b) in combinations(
            [row for row in shingle_sets if row[0] is not None], 2
        )
        if (n := len(a & b))
        and 100 * n >= similarity.min_percent * (len(a) + len(b) - n)
    )
    return [
        (i, len(shingles), roots.get(i, i), roots.get(i, i) == i)
        for i, shingles in shingle_sets
    ]


def build_edge_case_corpus():
    rng = random.Random(0)
    base_text = generate_text(1, 150)
    chain_words = generate_text(2, 600).split()
    variants = [
        replace_words(base_text, rng.sample(range(150), rng.randint(0, 5)), f"w{i}")
        for i in range(150)
    ]
    chain_texts = [
        " ".join(chain_words[start : start + 100]) for start in range(0, 400, 7)
    ]
    boilerplate = [
        f"{generate_text(3, 100)} {generate_text(i, rng.randint(5, 30))}"
        for i in range(10, 110)
    ]
    # With three-word shingles, Jaccard similarity 17/20 meets the 85% threshold; 16/19 is just below.
    at_threshold = [
        " ".join(f"{c}{i}" for i in range(n)) for c, n in zip("aabb", (22, 19, 21, 18))
    ]
    short_texts = ["a b", "A\tB", "a", "a b b", "É", "é", "", ""]
    texts = (
        variants
        + chain_texts
        + boilerplate
        + at_threshold
        + short_texts
        + [base_text] * 40
    )
    return (
        list(zip(rng.sample(range(-99, 900), len(texts)), texts))
        + build_edge_case_rows()
        + [(None, base_text)]
    )


@pytest.mark.parametrize(
    "similarity, part_shingles, max_broadcast_rows",
    [(SimilarityConfig(), 300_000, 500_000), (SimilarityConfig(3, 85), 5_000, 0)],
)
def test_groups_match_brute_force(
    spark, monkeypatch, similarity, part_shingles, max_broadcast_rows
):
    monkeypatch.setattr("cabcarbon.frames.MAX_BROADCAST_ROWS", max_broadcast_rows)
    rows = build_edge_case_corpus()
    actual = find_near_duplicate_groups(
        documents(spark, rows), similarity, part_shingles
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        find_near_duplicates_brute_force(rows, similarity)
    )


def mostly_boilerplate(i):
    return f"{generate_text(0, 100)} {generate_text(i, 14 + i % 20)}"


def close_only_to_the_original(i):
    return replace_words(
        generate_text(0, 100), [] if i == 700 else [5 + i % 41, 52 + i % 43], f"w{i}"
    )


@pytest.mark.parametrize(
    "text_of, n_groups", [(mostly_boilerplate, 1_499), (close_only_to_the_original, 1)]
)
def test_scales_linearly_with_many_similar_texts(spark, monkeypatch, text_of, n_groups):
    exploded_row_counts = []
    original_links_in_tiles = near_duplicates._links_in_tiles

    def spy_links_in_tiles(texts, similarity, assignments_df, tiles):
        exploded_row_counts.append(assignments_df.select(F.explode(tiles)).count())
        return original_links_in_tiles(texts, similarity, assignments_df, tiles)

    monkeypatch.setattr(near_duplicates, "_links_in_tiles", spy_links_in_tiles)
    rows = [(i, text_of(i)) for i in range(1, 1_500)]
    groups_df = find_near_duplicate_groups(documents(spark, rows), part_shingles=15_000)
    assert groups_df.where("kept").count() == n_groups
    assert sum(exploded_row_counts) < 3 * len(rows)


@pytest.mark.parametrize("size", [1, 3, 30, 3_000])
def test_sketches_have_no_empty_bins_and_meet_minhash_accuracy(size):
    n_pairs, n_bins = 200, 64
    set_starts = (np.arange(n_pairs) * 3 * size).repeat(2) + np.tile([0, size], n_pairs)
    elements = mix64(
        (set_starts[:, None] + np.arange(2 * size)).ravel().astype(np.uint64)
    )
    set_indices = np.arange(2 * n_pairs).repeat(2 * size)
    sketches = compute_similarity_sketches(set_indices, elements, 2 * n_pairs, n_bins)
    estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert sketches.max() < np.iinfo(np.uint64).max
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.015)
    assert estimates.var() < 1.25 * (1 / 3) * (2 / 3) / n_bins


def test_connected_components_on_long_path_and_random_graph(spark):
    rng = random.Random(1)
    edges = [*pairwise(rng.sample(range(200), 200))]
    edges += [rng.sample(range(200, 500), 2) for _ in range(170)]
    edges_df = create_small_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    expected = [
        (i, root) for i, root in find_connected_components(edges).items() if i != root
    ]
    assert sorted(connected_components(edges_df).collect()) == sorted(expected)
