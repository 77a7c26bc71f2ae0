import numpy as np
import pyarrow as pa
import pytest

from cabcarbon.llm.licenses import (
    CLASSES,
    UNKNOWN,
    template_similarity,
    train_license_classifier,
)
from tests.llm.corpus import documents, build_edge_case_rows, generate_text

# Synthetic license notices, worded differently from the classifier's training examples.
NOTICES = {
    "This library is offered under the MIT license; see COPYING.": "MIT",
    "Copyright 2019 Someone. All rights reserved. Licensed under the Apache License 2.0.": "Apache",
    " * Permission is hereby granted, free of charge, to any person\n * obtaining a copy of this"
    " software and associated\n * documentation files, to deal in it.": "MIT",
    "# Redistribution and use in source and binary forms, with or without\n# modification, are"
    " permitted provided that these conditions are met.": "BSD",
    "COVERED BY THE GNU GENERAL PUBLIC LICENSE, VERSION 2.": "GPL",
    "Covered by the GNU Lesser General Public License, version 2.1.": "LGPL",
    "Provided under the GNU Affero General Public License.": "AGPL",
    "SPDX-License-Identifier: MPL-2.0.": "MPL",
    "Photo licensed CC BY 4.0.": "CC-BY",
    "Text is available under CC BY-SA 3.0.": "CC-BY-SA",
    "Shared under CC BY-NC-SA 3.0.": "CC-BY-NC",
    "© 2021 Some Press. All rights reserved.": "All-Rights-Reserved",
    "Licensed under the Quarry Research License.": UNKNOWN,
    "He taught at MIT for years.": UNKNOWN,
    "You need a license to fish here.": UNKNOWN,
}


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [(i, generate_text(i)) for i in range(200)] + build_edge_case_rows()
    return train_license_classifier(
        documents(spark, rows + list(enumerate([*NOTICES] * 9, 300)))
    )


def test_detects_notices_embedded_in_text(spark, classifier):
    texts = [
        f"{generate_text(1)}\n\n{notice}\n{generate_text(2)}" for notice in NOTICES
    ]
    actual = classifier.scan(documents(spark, enumerate(texts))).collect()
    assert dict(zip(NOTICES, (row.license for row in actual))) == NOTICES


def test_scans_every_paragraph_of_long_text(spark, classifier):
    text = f"Released under the MIT License.\n{generate_text(1, 200_000)}\nLicensed under the BSD License."
    (row,) = classifier.scan(documents(spark, [(1, text)])).collect()
    assert (row.license, row.licenses) == ("MIT", ["BSD", "MIT"])
    assert [finding.paragraph for finding in row.findings] == [0, 2]


def test_partial_template_match_reports_finding_with_unknown_license(spark, classifier):
    partial_notice = (
        "Redistribution and use in source and binary forms, with or without"
    )
    assert 0.3 < template_similarity(partial_notice, "BSD") < 0.7
    (row,) = classifier.scan(documents(spark, [(1, partial_notice)])).collect()
    assert (row.license, [finding.family for finding in row.findings]) == (
        UNKNOWN,
        ["BSD"],
    )


def test_probabilities_are_calibrated(classifier):
    paragraphs = [*NOTICES, *(generate_text(seed) for seed in range(700, 740))]
    labels = [
        CLASSES.index(NOTICES.get(paragraph, UNKNOWN)) for paragraph in paragraphs
    ]
    probabilities = classifier.probabilities(pa.array(paragraphs))
    accuracy = np.mean(probabilities.argmax(axis=1) == labels)
    assert probabilities.max(axis=1).mean() == pytest.approx(accuracy, abs=0.08)


def test_edge_case_rows_have_unknown_license(spark, classifier):
    actual = classifier.scan(documents(spark, build_edge_case_rows())).collect()
    assert actual == [(doc_id, UNKNOWN, [], []) for doc_id, _ in build_edge_case_rows()]
