import math

import numpy as np
import pyarrow as pa
import pytest

from cabcarbon.frames import create_small_dataframe
from cabcarbon.llm.quality import (
    FtrlOptimizer,
    build_hashed_ngram_features,
    train_quality_classifier,
)
from tests.llm.corpus import (
    documents,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def example(seed):
    """Return a (text, quality label) pair. Even seeds produce synthetic low-quality text."""
    text = generate_text(seed)
    low_quality_texts = [
        text.replace(" ", " | "),
        text.upper().replace(" ", "!! "),
        f"w{seed} " * 60,
    ]
    return (text, 1) if seed % 2 else (low_quality_texts[seed % 3], 0)


def test_ftrl_updates_match_published_per_coordinate_rule():
    texts, labels = zip(*map(example, range(40)))
    optimizer = FtrlOptimizer()
    features = build_hashed_ngram_features(pa.array(texts), 64, 2)
    state = np.zeros((2, 64))
    optimizer.learn(state, features, np.array(labels))

    z, n = [0.0] * 64, [0.0] * 64
    for x, y in zip(features.dense_columns(0, 64), labels):
        inverse_rates = [
            (optimizer.beta + math.sqrt(n_i)) / optimizer.alpha + optimizer.l2
            for n_i in n
        ]
        w = [
            -math.copysign(max(abs(z_i) - optimizer.l1, 0), z_i) / r
            for z_i, r in zip(z, inverse_rates)
        ]
        for i, g in enumerate((1 / (1 + math.exp(-x @ w)) - y) * x):
            z[i] += (
                g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / optimizer.alpha * w[i]
            )
            n[i] += g * g
    np.testing.assert_allclose(state, [z, n], atol=1e-9)


@pytest.mark.parametrize("examples_per_shard", [60, 2_500])
def test_classifies_unseen_texts_and_scores_edge_cases(
    spark, monkeypatch, examples_per_shard
):
    monkeypatch.setattr("cabcarbon.llm.quality._EXAMPLES_PER_SHARD", examples_per_shard)
    docs = documents(
        spark, [(i, example(i)[0]) for i in range(400)] + build_edge_case_rows()
    )
    label_rows = [(i, example(i)[1]) for i in range(240)] + [
        (i, 1) for i, _ in build_edge_case_rows()
    ]
    label_rows += [(1, 0), (300, None), (301, 7), (-5, 0)]
    labels = with_conflicting_columns(
        create_small_dataframe(spark, label_rows, "doc_id long, quality int")
    )
    scores = [
        s
        for (s,) in docs.select(
            train_quality_classifier(docs, labels).score()
        ).collect()
    ]
    assert [score >= 0.5 for score in scores[240:400]] == [
        i % 2 for i in range(240, 400)
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[400] == scores[401] and scores[-2] == scores[-3]


def test_score_defaults_to_one_half_without_labels(spark):
    docs = documents(spark, [(1, "any")])
    labels = create_small_dataframe(spark, [], "doc_id int, quality int")
    assert docs.select(train_quality_classifier(docs, labels).score()).collect() == [
        (0.5,)
    ]
