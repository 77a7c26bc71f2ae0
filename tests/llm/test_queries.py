import hashlib
import os
import re
import struct
import zlib
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
import sentencepiece

from cabcarbon.llm import queries
from tests.compare import assert_same_rows

WITH_SQL = {
    queries.language_model_scores: queries.UNIGRAM_SCORES_SQL,
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
    queries.exact_duplicates: queries.EXACT_DUPLICATES_SQL,
}
QUERIES_WITHOUT_SQL = [
    queries.document_languages,
    queries.document_licenses,
    queries.piece_digests,
    queries.repeated_bytes,
    queries.benchmark_leaks,
    queries.near_duplicates,
    queries.quality_scores,
]


def table(data_dir, name="documents"):
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def join_with_source_table(result_df, data_dir, name="documents"):
    return result_df.toPandas().merge(
        table(data_dir, name).to_pandas(), on="doc_id", validate="1:1"
    )


@pytest.mark.parametrize("dataset", ["small_data", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("query", WITH_SQL)
def test_query_matches_reference_sql(spark, request, query, dataset):
    data_dir = request.getfixturevalue(dataset)
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda s: zlib.crc32(s.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in ("documents", "pages"):
            connection.register(name, table(data_dir, name))
        expected = connection.sql(WITH_SQL[query]).to_arrow_table()
    assert_same_rows(
        query(spark, data_dir).select(expected.column_names).toArrow(), expected
    )


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_returns_one_row_per_document_for_edge_case_and_empty_tables(
    spark, odd_corpus, empty_corpus, query
):
    assert sorted(row.doc_id for row in query(spark, odd_corpus).collect()) == list(
        range(25)
    )
    assert query(spark, empty_corpus).collect() == []


def test_language_accuracy_on_held_out_set(spark, medium_data):
    actual = join_with_source_table(
        queries.document_languages(spark, medium_data), medium_data
    )
    assert list(actual.held_out) == [
        zlib.crc32(b"%d" % i) % 4 == 2 for i in actual.doc_id
    ]
    assert (actual.lang == actual.lang_pred)[actual.held_out].mean() > 0.98


def test_quality_recall_per_class_on_held_out_set(spark, medium_data):
    actual = join_with_source_table(
        queries.quality_scores(spark, medium_data), medium_data, "labels"
    )
    actual = actual[actual.held_out]
    assert (actual.predicted == actual.quality).groupby(
        actual.quality
    ).mean().min() > 0.9


def test_identifies_license_families_from_notices(spark, medium_data):
    family_by_keyword = {
        "mit": "MIT",
        "apache": "Apache",
        "gnu": "GPL",
        "by-nc": "CC-BY-NC",
    }
    family_by_keyword["rights"] = "All-Rights-Reserved"
    pattern = r"mit(?= licen)|apache|gnu(?= general)|by-nc|rights"
    actual = join_with_source_table(
        queries.document_licenses(spark, medium_data), medium_data
    )
    expected = [
        {family_by_keyword[keyword] for keyword in re.findall(pattern, text.lower())}
        for text in actual.text
    ]
    assert list(map(set, actual.licenses)) == expected and any(expected)


def test_benchmark_leaks_match_quoted_items(spark, medium_data):
    items = table(medium_data, "benchmark").to_pylist()
    actual = join_with_source_table(
        queries.benchmark_leaks(spark, medium_data), medium_data
    )
    expected = [
        [i["item_id"] for i in items if i["text"].lower() in t.lower()]
        for t in actual.text
    ]
    assert list(map(list, actual.item_ids)) == expected and any(expected)


def test_piece_digests_match_sentencepiece(spark, odd_corpus):
    model_file = str(Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL))
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_file)
    for row in join_with_source_table(
        queries.piece_digests(spark, odd_corpus), odd_corpus
    ).itertuples():
        ids = tokenizer.encode(row.text or "", add_bos=True, add_eos=True)
        assert row.n_tokens == len(ids)
        assert (
            row.ids_sha256
            == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert (
            row.decoded_sha256
            == hashlib.sha256(tokenizer.decode(ids).encode()).hexdigest()
        )
