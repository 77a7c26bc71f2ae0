import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cabcarbon.llm.arrays import SparseMatrix
from cabcarbon.llm.sampling import bounded_sample
from cabcarbon.llm.tasks import SLICE_BYTES, iter_batch_slices
from cabcarbon.llm.words import SEPARATE_PUNCTUATION, DROP_PUNCTUATION, split_words
from tests.llm.corpus import documents


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0é  \t\n\v\f\r\x1c", max_size=30), max_size=6))
def test_split_words_matches_regex_and_hashes_consistently(texts):
    words = split_words(pa.array(["not this one", *texts])[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    actual = [word.decode() for word in words.strings().to_pylist()]
    assert actual == sum(expected, [])
    assert words.per_text().tolist() == list(map(len, expected))
    assert (
        len(set(actual))
        == len(set(words.hashes()))
        == len(set(zip(actual, words.hashes())))
    )


def test_punctuation_is_dropped_or_tokenized_separately():
    texts = pa.array(["“Déjà”—vu!! €2"])
    expected_by_mode = {
        DROP_PUNCTUATION: "Déjà vu €2",
        SEPARATE_PUNCTUATION: "“ Déjà ”— vu !! €2",
    }
    for mode, expected in expected_by_mode.items():
        assert (
            b" ".join(split_words(texts, mode).strings().to_pylist()).decode()
            == expected
        )


def test_ngrams_do_not_cross_text_boundaries():
    text_indices, hashes = split_words(pa.array(["a b", "", "a b a"])).ngrams(3)
    assert np.bincount(text_indices).tolist() == [3, 0, 6]
    assert len(set(hashes)) == 5


def test_batch_slices_are_bounded_without_splitting_long_texts():
    texts = pa.array(["a", "b" * 2 * SLICE_BYTES, "", "c"])
    assert list(iter_batch_slices(texts)) == [slice(0, 1), slice(1, 2), slice(2, 4)]


def test_sparse_matmul_matches_dense():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(300, 90)) * (rng.random((300, 90)) < 0.2)
    dense[7] = 0
    sparse = SparseMatrix(dense.shape, *np.nonzero(dense), dense[np.nonzero(dense)])
    np.testing.assert_allclose(sparse @ dense.T, dense @ dense.T, atol=1e-9)
    np.testing.assert_allclose(sparse.transposed() @ dense, dense.T @ dense, atol=1e-9)
    np.testing.assert_array_equal(sparse.dense_columns(10, 5), dense[:, 10:15])


def test_sample_is_bounded_stratified_and_independent_of_partitioning(spark):
    rows = [(i, "", "rare" if i < 30 else "common") for i in range(3_000)] + [
        (5, "", "rare")
    ] * 900
    docs = documents(spark, [*rows, (None, "", "rare")], ", lang string")
    sample, repartitioned_sample = (
        bounded_sample(df, 100, "lang").collect() for df in (docs, docs.repartition(3))
    )
    assert sorted(sample) == sorted(repartitioned_sample)
    assert len(sample) == len({row.doc_id for row in sample}) == 100
    assert sum(row.lang == "rare" for row in sample) == 30
