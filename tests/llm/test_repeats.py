import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabcarbon.llm.repeats import remove_duplicate_substrings
from cabcarbon.llm.suffix_array import COVER, PERIOD, sort_suffixes
from tests.llm.corpus import (
    documents,
    replace_words,
    build_edge_case_rows,
    generate_text,
)


def find_repeats_brute_force(rows, width):
    texts = [
        (math.inf if i is None else i, i, (text or "").encode()) for i, text in rows
    ]
    min_rank_by_window = {}
    for rank, _, text in sorted(texts, key=lambda row: row[0]):
        for start in range(len(text) - width + 1):
            min_rank_by_window.setdefault(text[start : start + width], rank)
    for rank, doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if min_rank_by_window[text[start : start + width]] < rank:
                removal_mask[start : start + width] = b"\1" * width
        spans = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(text), sum(removal_mask), spans, bytes(
            b for b, removed in zip(text, removal_mask) if not removed
        )


def assert_matches_brute_force(spark, rows, width, **settings):
    result_rows = remove_duplicate_substrings(
        documents(spark, rows), width, **settings
    ).collect()
    actual = [
        (*row[:3], tuple(map(tuple, row.spans)), bytes(row.kept)) for row in result_rows
    ]
    assert Counter(actual) == Counter(find_repeats_brute_force(rows, width))


def test_difference_cover_generates_all_residues():
    assert set(((COVER[:, None] - COVER) % PERIOD).ravel()) == set(range(PERIOD))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\0" * 45, b"ab" * 40, b"a", b"\xff" * 33]),
        max_size=12,
    ),
    st.sampled_from([3, 50, 10_000]),
)
def test_sorts_suffixes_with_long_common_prefixes(parts, bucket_size):
    text = b"".join(parts)
    buckets = sort_suffixes(
        np.frombuffer(text, np.uint8), np.arange(len(text)), bucket_size
    )
    actual = [position for bucket in buckets for position in bucket]
    assert actual == sorted(range(len(text)), key=lambda position: text[position:])


@pytest.mark.parametrize(
    "settings", [{}, {"block_bytes": 40_000, "common_from": 3, "max_fan_out": 4}]
)
def test_removed_bytes_match_brute_force(spark, settings):
    shared_text = generate_text(0, 60, "south")
    rng = random.Random(0)
    texts = [
        f"{generate_text(i, 20)}{shared_text[rng.randrange(99) :]}{generate_text(-i, 9)}"
        for i in range(1, 80)
    ]
    texts += [
        shared_text,
        replace_words(shared_text, [30]),
        "x" * 49,
        "x" * 50,
        "x" * 900,
        shared_text * 3,
    ]
    # Include a substring that would only be a duplicate if matches crossed document boundaries.
    texts += ["q" * 30, "r" * 30, "q" * 30 + "r" * 30, "ab " * 400, "b ab" + " ab" * 90]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts)) + [
        (None, shared_text)
    ]
    assert_matches_brute_force(spark, rows + build_edge_case_rows(), 50, **settings)


@pytest.mark.parametrize("width", [1, 7, 12])
def test_short_windows_on_binary_alphabet_match_brute_force(spark, width):
    rng = random.Random(width)
    rows = [
        (i // 2, "".join(rng.choices("ab", k=rng.randrange(90)))) for i in range(60)
    ]
    assert_matches_brute_force(spark, rows, width, common_from=20)


def test_text_is_shuffled_once(spark, small_data):
    result_df = remove_duplicate_substrings(
        spark.read.parquet(f"{small_data}/documents.parquet")
    )
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 2)
