"""Vectorized tokenization of text batches into words and word n-grams."""

from dataclasses import dataclass
from string import ascii_letters, digits, whitespace

import numpy as np
import pyarrow as pa

from cabcarbon.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    hash_ranges,
    mix64,
    to_utf8_buffers,
)

_GAP, _LETTER, _MARK = range(3)


def _build_byte_class_table(punctuation: int) -> bytes:
    byte_classes = dict.fromkeys(whitespace.encode(), _GAP)
    byte_classes |= dict.fromkeys(
        [*(ascii_letters + digits).encode(), *range(128, 256)], _LETTER
    )
    return bytes(byte_classes.get(byte, punctuation) for byte in range(256))


# Tokenization modes: treat punctuation as part of a word, a delimiter, or a separate token.
SPLIT_ON_WHITESPACE = _build_byte_class_table(punctuation=_LETTER)
DROP_PUNCTUATION = _build_byte_class_table(punctuation=_GAP)
SEPARATE_PUNCTUATION = _build_byte_class_table(punctuation=_MARK)


@dataclass(frozen=True)
class Words:
    """Words as byte ranges in ``data``. Text ``i`` spans words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def per_text(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.per_text())

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends - self.starts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        boundaries = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        return binary_array(self.data, boundaries).take(
            np.arange(1, len(boundaries), 2)
        )

    def ngrams(self, max_order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every word n-gram of order 1 to ``max_order``."""
        return hash_ngrams(self.owners(), self.hashes(), max_order)


def split_words(texts: pa.Array, mode: bytes = SPLIT_ON_WHITESPACE) -> Words:
    """Tokenize non-null, valid UTF-8 texts. Whitespace is space and U+0009 to U+000D."""
    data, text_offsets = to_utf8_buffers(texts)
    byte_classes = np.frombuffer(bytearray(data).translate(mode), np.uint8)
    if mode != SPLIT_ON_WHITESPACE:
        byte_classes[_find_multibyte_punctuation(data)] = mode[ord(".")]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_offsets] = True
    in_word = byte_classes != _GAP
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets))


def _find_multibyte_punctuation(data: np.ndarray) -> np.ndarray:
    """Return the byte indices of U+0080 to U+00BF and U+2000 to U+203F (quotes, dashes, etc.)."""
    latin = np.flatnonzero(data == 0xC2)
    general = np.flatnonzero(data == 0xE2)
    general = general[data[general + 1] == 0x80]
    return np.concatenate([latin, latin + 1, general, general + 1, general + 2])


def hash_ngrams(
    text_ids: np.ndarray, tokens: np.ndarray, max_order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text ID and hash of every n-gram of order 1 to ``max_order`` within a text."""
    all_text_ids = [text_ids]
    all_hashes = [tokens]
    hashes = tokens
    for offset in range(1, max_order):
        hashes = mix64(hashes[:-1] * GOLDEN_RATIO_64 + tokens[offset:])
        in_same_text = text_ids[:-offset] == text_ids[offset:]
        all_text_ids.append(text_ids[offset:][in_same_text])
        all_hashes.append(hashes[in_same_text])
    return np.concatenate(all_text_ids), np.concatenate(all_hashes)
