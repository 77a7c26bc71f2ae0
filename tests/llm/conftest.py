import pytest

from tests.llm.corpus import CONFLICTING_COLUMNS, generate_text, write_table


def _write_corpus(output_dir, texts):
    rows = list(enumerate(texts))
    columns = ["text", "lang", "held_out", *CONFLICTING_COLUMNS]
    for name, table_rows, column_types in (
        (
            "documents",
            [(*row, "north") for row in rows],
            dict.fromkeys(columns, "string"),
        ),
        ("labels", [(i, i % 2) for i, _ in rows], dict(quality="int32")),
    ):
        write_table(
            output_dir / f"{name}.parquet", table_rows, doc_id="int64", **column_types
        )
    write_table(
        output_dir / "pages.parquet", rows, page_id="int64", html="string", url="string"
    )
    write_table(
        output_dir / "benchmark.parquet", rows[:3], item_id="int64", text="string"
    )
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Write a corpus with nulls, blanks, duplicates, and texts at or just under 1,000 bytes."""
    texts = [
        None,
        "",
        generate_text(1),
        " \n",
        "é" * 500,
        "é" * 499 + "e",
        "A\va É é",
        generate_text(2, 400),
    ]
    return _write_corpus(
        tmp_path_factory.mktemp("odd corpus"), texts * 3 + [generate_text(3)]
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return _write_corpus(tmp_path_factory.mktemp("empty_corpus"), [])
