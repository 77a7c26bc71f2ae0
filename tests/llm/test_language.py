import math
import re

import numpy as np
import pyarrow as pa

from cabcarbon.llm.language import UNDETERMINED, Landmarks, train_language_identifier
from tests.llm.corpus import SYLLABLES, documents, build_edge_case_rows, generate_text


def predict_languages(spark, identifier, rows):
    predictions_df = (
        documents(spark, rows).select(identifier.predict().alias("p")).select("p.*")
    )
    return predictions_df.collect()


def test_kernel_matches_cosine_similarity_of_ngram_sets():
    def extract_ngrams(text):
        normalized = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
        return {
            normalized[i : i + n]
            for n in range(1, 5)
            for i in range(len(normalized) - n + 1)
        }

    texts = [
        "",
        "a",
        "Ab,  ab!",
        "12",
        *(generate_text(1, 900, language) for language in SYLLABLES),
    ]
    ngram_sets = list(map(extract_ngrams, texts))
    expected = [
        [len(a & b) / math.sqrt(len(a) * len(b)) for b in ngram_sets[2:]]
        for a in ngram_sets
    ]
    actual = Landmarks(pa.array(texts[2:])).kernel(pa.array(texts))
    np.testing.assert_allclose(actual, expected, rtol=1e-4)


def test_predicts_language_of_unseen_texts_and_handles_edge_cases(spark):
    languages = [*SYLLABLES] * 40
    train_rows = [
        (i, generate_text(i, 5 + i, language), language)
        for i, language in enumerate(languages)
    ]
    edge_case_rows = [(*row, "north") for row in build_edge_case_rows()] + [
        (-1, generate_text(0), None),
        (-2, "42", "digits"),
    ]
    docs = documents(spark, train_rows + edge_case_rows, ", lang string")
    identifier = train_language_identifier(docs, n_landmarks=30)
    assert identifier.languages == sorted(SYLLABLES)

    test_rows = [
        (i, generate_text(500 + i, 8, language)) for i, language in enumerate(languages)
    ]
    predictions = predict_languages(spark, identifier, test_rows)
    assert [row.lang for row in predictions] == languages
    assert all(0.5 < row.score <= 1 for row in predictions)

    mixed_language_text = generate_text(1, 30, "east") + generate_text(
        2, 200_000, "south"
    )
    predictions = predict_languages(
        spark,
        identifier,
        [*build_edge_case_rows(), (1, "λόγος και έργο"), (2, mixed_language_text)],
    )
    assert predictions[:5] == [(UNDETERMINED, 0)] * 5
    assert (
        predictions[5].lang == predictions[7].lang == "north"
        and predictions[7] == predictions[8]
    )
    assert predictions[-2].score < 0.3
    assert predictions[-1].lang == "south"


def test_predicts_undetermined_without_training_labels(spark):
    identifier = train_language_identifier(
        documents(spark, [(1, "text", None)], ", lang string")
    )
    assert predict_languages(spark, identifier, [(1, "text")]) == [(UNDETERMINED, 0)]


def test_breaks_language_ties_alphabetically(spark):
    docs = documents(spark, [(1, "same", "b"), (2, "same", "a")], ", lang string")
    assert (
        predict_languages(spark, train_language_identifier(docs), [(1, "same")])[0].lang
        == "a"
    )
