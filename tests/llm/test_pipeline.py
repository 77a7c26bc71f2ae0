import pytest

import corpus_pipeline
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    replace_words,
    build_edge_case_rows,
    generate_text,
    write_table,
)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write a corpus of 60 clean documents plus documents that each filter stage must drop."""
    data_dir = tmp_path_factory.mktemp("planted")
    benchmark_text = generate_text(500, 40)
    rows = [
        (i, generate_text(i, 120, language), language)
        for i, language in enumerate([*SYLLABLES] * 20)
    ]
    rows += [(60, "12 34", "north"), (61, None, "north"), (62, "λόγος και έργο", None)]
    rows += [(-1, *rows[7][1:]), (63, replace_words(rows[3][1], [50]), "north")]
    rows += [(64, f"{generate_text(64)} {benchmark_text} {generate_text(65)}", "north")]
    write_table(
        data_dir / "documents.parquet",
        rows,
        doc_id="int64",
        text="string",
        lang="string",
    )
    write_table(
        data_dir / "benchmark.parquet",
        [(1, benchmark_text)],
        item_id="int64",
        text="string",
    )
    return str(data_dir)


def test_encodes_only_clean_documents(spark, planted):
    actual = corpus_pipeline.run(spark, planted).collect()
    assert sorted(row.doc_id for row in actual) == list(range(60))
    assert all(row.round_trips and row.n_tokens == len(row.ids) > 120 for row in actual)


def test_language_filter_keeps_texts_with_letters_when_labels_are_missing(
    spark, planted
):
    docs = documents(
        spark, [(1, "words", None), (2, "42", None), (3, None, None)], ", lang string"
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, planted)
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "stage, n_rows", [*zip(dict(corpus_pipeline.STAGES).values(), [5, 8, 10, 10, 10])]
)
def test_each_stage_handles_edge_case_rows_and_extra_columns(
    spark, planted, stage, n_rows
):
    docs = documents(
        spark, [(*row, "north") for row in build_edge_case_rows()], ", lang string"
    )
    result_df = stage(spark, docs, planted)
    rows = result_df.collect()
    assert len(rows) == n_rows
    if stage is not corpus_pipeline.encode:
        assert result_df.dtypes == docs.dtypes and set(rows) <= set(docs.collect())
