"""Licence notice detection using a paragraph classifier verified by template matching.

A multinomial logistic regression on word n-grams labels each paragraph with a licence family or
``unknown``. It is trained on augmented standard notices, with prose sampled from the corpus as
``unknown`` examples. A prediction is accepted only if the paragraph also contains most of the word
bigrams in one of that family's names or wordings.
"""

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm import license_notices as notices
from cabcarbon.llm.arrays import SparseMatrix, count_values
from cabcarbon.llm.sampling import bounded_sample
from cabcarbon.llm.tasks import map_text, sanitize_text
from cabcarbon.llm.words import DROP_PUNCTUATION, split_words

UNKNOWN = "unknown"
CLASSES = (UNKNOWN, *notices.LICENSE_FAMILIES)

# A blank line or a line that ends a sentence. Other line breaks are treated as line wrapping.
_PARAGRAPH_END = r"[.!?\n][ \t\r]*\n"
# Sampled paragraphs with these keywords may be notices, so they are not used as negative examples.
_LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|rights|rechte|droits|derechos|permi|redistr|domain|gpl|\bcc.?(by|0)"
)
_MAX_ORDER = 3
_MAX_EXAMPLE_LENGTH = 5_000
_VARIANTS_PER_CLASS = 160
_FINDING_TYPE = pa.struct(
    {
        "paragraph": "int32",
        "family": "string",
        "probability": "double",
        "similarity": "double",
    }
)


def _extract_ngrams(paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return split_words(pc.utf8_lower(paragraphs), DROP_PUNCTUATION).ngrams(_MAX_ORDER)


def _extract_features(paragraphs: pa.Array, ngrams: pd.Index) -> SparseMatrix:
    """Build a binary feature matrix marking which ``ngrams`` occur in each paragraph."""
    rows, hashes = _extract_ngrams(paragraphs)
    columns = ngrams.get_indexer(hashes)
    flat_indices, _ = count_values((rows * len(ngrams) + columns)[columns >= 0])
    shape = len(paragraphs), len(ngrams)
    return SparseMatrix(
        shape,
        *np.divmod(flat_indices, len(ngrams)),
        np.ones(len(flat_indices), np.float32),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def template_similarity(paragraph: str, family: str) -> float:
    """Return the highest fraction of any ``family`` template's bigrams found in the paragraph.

    Single-word templates are matched on that word.
    """
    names, wordings = notices.LICENSE_FAMILIES[family]
    words, *templates = (
        re.findall(r"[^\W_]+", t.lower()) for t in (paragraph, *names, *wordings)
    )
    paragraph_ngrams = {*words, *pairwise(words)}
    template_ngrams = [
        set(pairwise(template)) or set(template) for template in templates
    ]
    return max(
        len(ngrams & paragraph_ngrams) / len(ngrams) for ngrams in template_ngrams
    )


@dataclass(frozen=True)
class LicenseClassifier:
    ngrams: pd.Index
    weights: np.ndarray
    intercepts: np.ndarray

    def scan(self, docs: DataFrame, min_similarity: float = 0.7) -> DataFrame:
        """Detect licences, returning one row per input row. Reads only ``doc_id`` and ``text``.

        ``findings`` lists the paragraphs where a family's probability exceeds 0.5. ``licenses``
        lists the families confirmed by a template match. ``license`` is the family of the first
        confirmed paragraph, or ``unknown`` if there is none (e.g. for null or empty text).
        """
        finding_schema = "struct<paragraph: int, family: string, probability: double, similarity: double>"
        findings = map_text("text", self._findings, f"array<{finding_schema}>").alias(
            "findings"
        )
        confirmed = F.filter(
            "findings", lambda finding: finding.similarity >= min_similarity
        ).family
        return docs.select("doc_id", findings).select(
            "doc_id",
            F.coalesce(F.get(confirmed, 0), F.lit(UNKNOWN)).alias("license"),
            F.sort_array(F.array_distinct(confirmed)).alias("licenses"),
            "findings",
        )

    def probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        """Return each paragraph's class probabilities, in :data:`CLASSES` order."""
        return _softmax(
            _extract_features(paragraphs, self.ngrams) @ self.weights + self.intercepts
        )

    def _findings(self, texts: pa.Array) -> pa.Array:
        paragraphs_by_text = pc.split_pattern_regex(texts, _PARAGRAPH_END)
        paragraphs = paragraphs_by_text.flatten()
        offsets = paragraphs_by_text.offsets.to_numpy()
        probabilities = self.probabilities(paragraphs)
        probabilities[:, CLASSES.index(UNKNOWN)] = 0
        findings = [[] for _ in range(len(texts))]
        for row, label in np.argwhere(probabilities > 0.5):
            text_index = np.searchsorted(offsets, row, "right") - 1
            family = CLASSES[label]
            probability = float(probabilities[row, label])
            similarity = template_similarity(paragraphs[row].as_py(), family)
            findings[text_index].append(
                (int(row - offsets[text_index]), family, probability, similarity)
            )
        return pa.array(findings, pa.list_(_FINDING_TYPE))


def train_license_classifier(
    docs: DataFrame, max_prose_docs: int = 1_500, seed: int = 0
) -> LicenseClassifier:
    """Train a licence family classifier, using prose from ``docs`` as negative examples.

    One paragraph is sampled from each of up to ``max_prose_docs`` documents. A quarter of all
    examples is held out for probability calibration. If the corpus is empty, the classifier is
    trained on the built-in notices only.
    """
    examples = list(
        _generate_examples(_sample_prose(docs, max_prose_docs), random.Random(seed))
    )
    paragraphs = pa.array([e[0] for e in examples])
    labels = np.array([e[1] for e in examples])
    notice_texts = [text for text, _ in _generate_examples([], random.Random(seed))]
    ngrams = pd.Index(np.unique(_extract_ngrams(pa.array(notice_texts))[1]))

    is_holdout = np.arange(len(labels)) % 4 == 0
    weights, intercepts = _fit(
        _extract_features(paragraphs.filter(~is_holdout), ngrams), labels[~is_holdout]
    )
    logits = (
        _extract_features(paragraphs.filter(is_holdout), ngrams) @ weights + intercepts
    )
    scale, biases = _calibrate(logits, labels[is_holdout])
    return LicenseClassifier(ngrams, scale * weights, scale * intercepts + biases)


def _sample_prose(docs: DataFrame, max_rows: int) -> list[str]:
    sample = bounded_sample(docs.select("doc_id", "text"), max_rows)
    usable = F.filter(
        F.split(sanitize_text("text"), _PARAGRAPH_END),
        lambda text: (F.length(text) <= _MAX_EXAMPLE_LENGTH)
        & ~text.rlike(_LICENSE_KEYWORD_PATTERN),
    )
    middle_paragraph = F.get("usable", (F.size("usable") / 2).cast("int"))
    rows = sample.select(usable.alias("usable")).select(middle_paragraph).collect()
    return sorted(paragraph for (paragraph,) in rows if paragraph)


def _generate_examples(
    prose: list[str], rng: random.Random
) -> Iterator[tuple[str, int]]:
    """Yield ``(paragraph, label)`` pairs: the prose, then notices with optional surrounding text."""
    yield from ((paragraph, CLASSES.index(UNKNOWN)) for paragraph in ["", *prose])
    negatives = notices.LicenseFamily(
        notices.NEGATIVE_NAMES, notices.NEGATIVE_SENTENCES
    )
    for family, (names, wordings) in [
        *notices.LICENSE_FAMILIES.items(),
        *[(UNKNOWN, negatives)] * 3,
    ]:
        for template in rng.choices(names + wordings, k=_VARIANTS_PER_CLASS):
            parts = [rng.choice(notices.NOTICE_TEMPLATES).format(template)]
            if template in wordings:
                words = template.split()
                parts = [word for word in words if len(words) < 8 or rng.random() < 0.9]
            if rng.random() < 0.3:
                parts.insert(0, f"Copyright (c) {rng.randint(1990, 2025)} the authors.")
            # A named licence takes precedence over leading "All rights reserved" boilerplate.
            if family != UNKNOWN and rng.random() < 0.2:
                parts.insert(
                    0, notices.LICENSE_FAMILIES[notices.ALL_RIGHTS_RESERVED].wordings[0]
                )
            if rng.random() < 0.3 and prose:
                parts = [rng.choice(prose), *parts, rng.choice(prose)]
            yield " ".join(parts), CLASSES.index(family)


def _fit(
    features: SparseMatrix, labels: np.ndarray, n_steps: int = 100, l1: float = 1e-5
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and intercepts by accelerated proximal gradient descent. L1 zeroes most weights."""
    learning_rate = 4.0
    transposed = features.transposed()
    targets = np.eye(len(CLASSES), dtype=np.float32)[labels]
    params = lookahead = np.zeros((features.shape[1] + 1, len(CLASSES)), np.float32)
    for step in range(n_steps):
        errors = (_softmax(features @ lookahead[:-1] + lookahead[-1]) - targets) / len(
            labels
        )
        updated = lookahead - learning_rate * np.vstack(
            [transposed @ errors, errors.sum(axis=0)]
        )
        updated[:-1] -= updated[:-1].clip(-learning_rate * l1, learning_rate * l1)
        params, lookahead = updated, updated + step / (step + 3) * (updated - params)
    return params[:-1], params[-1]


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search the logit scale and ``unknown`` bias that minimise held-out cross-entropy.

    Targets are label-smoothed, as in Platt scaling.
    """
    smoothing = 1 / (np.bincount(labels)[labels, None] + 2)
    targets = (1 - smoothing) * np.eye(len(CLASSES))[labels] + smoothing / len(CLASSES)
    is_unknown = np.array(CLASSES) == UNKNOWN

    def loss(params: tuple[float, float]) -> float:
        scale, bias = params
        return -(
            targets * np.log(_softmax(scale * logits + bias * is_unknown) + 1e-12)
        ).sum()

    scale, bias = min(product(np.geomspace(0.5, 2, 9), np.linspace(-2, 2, 9)), key=loss)
    return float(scale), (bias * is_unknown).astype(np.float32)
