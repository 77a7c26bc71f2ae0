"""SentencePiece encoding and decoding as column functions, for BPE models."""

import re
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cabcarbon.llm.arrays import (
    binary_array,
    list_array,
    is_run_start,
    struct_array,
    to_utf8_buffers,
)
from cabcarbon.llm.last_tokens import WordEncoder
from cabcarbon.llm.piece_model import (
    SPACE_MARK,
    PieceType,
    PieceModel,
    parse_piece_model,
)
from cabcarbon.llm.tasks import SLICE_ROWS, map_text
from cabcarbon.session import share
from cabcarbon.sources.storage import Storage

# Sentinel bytes used during decoding. They never occur in valid UTF-8.
_PIECE_SPACE = b"\xfd"
_BAD_BYTE = b"\xfe"
_CONTROL = b"\xff"
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class PieceCodec:
    """A tokenizer whose token ids and decoded text match the SentencePiece library."""

    def __init__(self, model: PieceModel) -> None:
        self._encoder = _Encoder(model)
        self._decoder = _Decoder(model)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a codec from a ``.model`` file on any file system that Spark can read."""
        return cls(parse_piece_model(Storage(spark, path).read_bytes(path)))

    def encode(self, text: Column | str = "text") -> Column:
        """Encode each full text as token ids, adding BOS and EOS. Null is treated as empty text."""
        # Without the coalesce, Spark would inline this UDF call into every UDF that uses its result.
        return F.coalesce(map_text(text, self._encoder.encode, "array<int>"), F.array())

    def decode(self, ids: Column | str) -> Column:
        """Decode each array of token ids. Null ids are skipped, and a null array gives empty text.

        Invalid UTF-8 bytes become U+FFFD. An id outside the vocabulary raises an error.
        """
        decoder = share(SparkSession.active(), self._decoder)

        @F.arrow_udf("string")
        def decode(batch: pa.Array) -> pa.Array:
            slices = (
                batch.slice(start, SLICE_ROWS)
                for start in range(0, len(batch), SLICE_ROWS)
            )
            return pa.concat_arrays([decoder.value.decode(rows) for rows in slices])

        return decode(ids)

    def round_trip(self, text: Column | str = "text", packed: bool = False) -> Column:
        """Encode and decode in one pass, returning a struct of token ``ids`` and decoded ``text``.

        With ``packed``, the ids are a single binary value of little-endian unsigned 32-bit integers.
        """
        return_type = (
            f"struct<ids: {'binary' if packed else 'array<int>'}, text: string>"
        )
        return map_text(text, partial(self._round_trip, packed), return_type)

    def _round_trip(self, packed: bool, texts: pa.Array) -> pa.Array:
        ids = self._encoder.encode(texts)
        decoded = self._decoder.decode(ids)
        if packed:
            data = ids.values.to_numpy().astype("<u4").view(np.uint8)
            ids = binary_array(data, 4 * ids.offsets.to_numpy())
        return struct_array(ids=ids, text=decoded)


class _Encoder:
    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._frame = [model.begin_id, model.end_id]

    @cached_property
    def _words(self) -> WordEncoder:
        """Built lazily on each worker, because the lookup tables are much larger than the model."""
        return WordEncoder(self._model)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each distinct word once, then concatenate the token ids for each text."""
        words, text_offsets = _split_before_spaces(texts)
        words = words.dictionary_encode()
        ids, id_offsets = self._words.encode(*to_utf8_buffers(words.dictionary))
        ids_by_word = list_array(id_offsets, ids).take(words.indices)
        offsets = ids_by_word.offsets.to_numpy()[text_offsets]
        insert_positions = offsets.repeat(2)[1:-1]
        bos_eos_ids = self._frame * len(texts)
        ids_with_bos_eos = np.insert(
            ids_by_word.values.to_numpy(), insert_positions, bos_eos_ids
        )
        return list_array(offsets + 2 * np.arange(len(offsets)), ids_with_bos_eos)


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words, with their leading spaces, and each text's offset into them.

    No token spans these word boundaries.
    """
    data, offsets = to_utf8_buffers(pc.replace_substring(texts, SPACE_MARK, " "))
    is_non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_non_empty], ord(" "))
    offsets[1:] += np.cumsum(is_non_empty)
    is_boundary = np.append(is_run_start(data) & (data == ord(" ")), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class _Decoder:
    def __init__(self, model: PieceModel) -> None:
        byte_converters = {
            PieceType.NORMAL: lambda text: text.encode().replace(b" ", _PIECE_SPACE),
            PieceType.BYTE: lambda text: (
                bytes.fromhex(text[3:5]) if text < "<0xF8>" else _BAD_BYTE
            ),
            PieceType.UNKNOWN: lambda _: model.unknown_text.encode(),
            PieceType.CONTROL: lambda _: _CONTROL,
        }
        self._surfaces = pa.array(
            [byte_converters[kind](text) for text, _, kind in model.pieces]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        offsets = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0)))
        pieces = list_array(
            offsets, self._surfaces.take(id_lists.flatten()).fill_null(b"")
        )
        return pa.array(
            [*map(_decode_text, pc.binary_join(pieces, b"").to_pylist())], pa.string()
        )


def _decode_text(joined: bytes) -> str:
    """Decode concatenated pieces as UTF-8.

    Control pieces produce no output, but prevent the bytes around them from forming a character.
    """
    utf8 = joined.strip(_CONTROL).removeprefix(_PIECE_SPACE).replace(_PIECE_SPACE, b" ")
    try:
        return utf8.decode()
    except UnicodeDecodeError:
        parts = (part.decode(errors="surrogateescape") for part in utf8.split(_CONTROL))
        return _ESCAPED_BYTE_PATTERN.sub("�", "".join(parts))
