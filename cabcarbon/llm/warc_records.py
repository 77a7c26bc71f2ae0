"""Low-level WARC I/O: encode records, and read headers without loading their content blocks."""

import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_RECORD_END = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header whose only extra field, "sl", holds the member's compressed and uncompressed sizes.
_SIZED_HEADER = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"
_SIZES_STRUCT = struct.Struct("<II")
_HEADER_BYTES = len(_SIZED_HEADER) + _SIZES_STRUCT.size
_EXTRA_FIELD = slice(10, len(_SIZED_HEADER))
_LOOKAHEAD_BYTES = 768
_CHUNK_BYTES = 1 << 16
_MAX_HEADER_BYTES = 1 << 22
_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")


class WarcFormatError(ValueError):
    """Raised when a file is truncated or is not a valid WARC file."""


def encode_record(headers: Mapping[str, str], block: bytes, level: int = 4) -> bytes:
    """Encode a record as its own gzip member, percent-encoding control characters in headers."""
    fields = {**headers, "Content-Length": len(block)}
    lines = (
        _CONTROL_CHAR_PATTERN.sub(lambda match: quote(match[0]), f"{k}: {v}")
        for k, v in fields.items()
    )
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _RECORD_END + block + _RECORD_END
    )
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    sizes = _SIZES_STRUCT.pack(
        _HEADER_BYTES + len(compressed) + _SIZES_STRUCT.size, len(record)
    )
    return (
        _SIZED_HEADER
        + sizes
        + compressed
        + _SIZES_STRUCT.pack(zlib.crc32(record), len(record))
    )


class RecordReader:
    """Iterates over the record headers of a plain or gzipped WARC file, lowercasing field names.

    Blocks not requested with :meth:`read_block` are skipped. The reader seeks past them in plain
    files and in gzip members that declare their size; otherwise it decompresses and discards them.
    """

    def __init__(self, file: BinaryIO) -> None:
        is_gzip = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        file.seek(0)
        self._source = _GzipMemberReader(file) if is_gzip else _PlainFileReader(file)
        self._ahead = b""
        self._block_bytes = 0

    def __iter__(self) -> Iterator[dict[str, str]]:
        while header := self._next_header():
            version, *lines = re.sub(r"\r\n[ \t]+", " ", header).split("\r\n")
            pairs = (line.partition(":") for line in lines)
            fields = {
                name.strip().lower(): value.strip(" \t") for name, _, value in pairs
            }
            if (
                not version.startswith("WARC/")
                or not fields.get("content-length", "").isdecimal()
            ):
                raise WarcFormatError(
                    f"Expected a WARC header with a length, got {header[:80]!r}"
                )
            self._block_bytes = int(fields["content-length"])
            yield fields
            self._skip(self._block_bytes + len(_RECORD_END))

    def read_block(self) -> bytes:
        """Read the content block of the current record."""
        size, self._block_bytes = self._block_bytes, 0
        chunks, n_read = [self._ahead], len(self._ahead)
        while n_read < size + len(_RECORD_END):
            chunks.append(self._source.read(size + len(_RECORD_END) - n_read))
            if not chunks[-1]:
                raise WarcFormatError("The file ends inside a record")
            n_read += len(chunks[-1])
        data = b"".join(chunks)
        self._ahead = data[size:]
        return data[:size]

    def _next_header(self) -> str:
        while _RECORD_END not in self._ahead.lstrip(b"\r\n"):
            chunk = self._source.read(max(_LOOKAHEAD_BYTES, len(self._ahead)))
            if not chunk and not self._ahead.strip():
                return ""
            if not chunk or len(self._ahead) > _MAX_HEADER_BYTES:
                raise WarcFormatError("A header does not end")
            self._ahead += chunk
        header, _, self._ahead = self._ahead.lstrip(b"\r\n").partition(_RECORD_END)
        return header.decode(errors="replace")

    def _skip(self, size: int) -> None:
        if size > len(self._ahead):
            self._source.skip(size - len(self._ahead))
        self._ahead = self._ahead[size:]


class _PlainFileReader:
    def __init__(self, file: BinaryIO) -> None:
        self.read, self._seek = file.read, file.seek

    def skip(self, size: int) -> None:
        self._seek(size - 1, io.SEEK_CUR)
        if not self.read(1):
            raise WarcFormatError("The file ends inside a record")


class _GzipMemberReader:
    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = None
        self._input = b""
        self._member_end = self._stated_size = self._n_inflated = 0

    def read(self, size: int) -> bytes:
        """Read up to ``size`` decompressed bytes from one member. Return empty bytes at EOF."""
        while self._inflater or self._open_member():
            data = self._inflater.decompress(self._input, size)
            self._n_inflated += len(data)
            self._input = self._inflater.unconsumed_tail
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
                self._inflater = None
            elif not data and not self._input:
                self._input = self._file.read(
                    min(size + _LOOKAHEAD_BYTES, _CHUNK_BYTES)
                )
                if not self._input:
                    raise WarcFormatError("The file ends inside a gzip member")
            if data:
                return data
        return b""

    def skip(self, size: int) -> None:
        if (
            self._inflater
            and self._n_inflated + size == self._stated_size
            and self._leave_member()
        ):
            return
        while size:
            data = self.read(min(size, _CHUNK_BYTES))
            if not data:
                raise WarcFormatError("The file ends inside a record")
            size -= len(data)

    def _open_member(self) -> bool:
        start, self._input = self._file.tell(), self._file.read(_HEADER_BYTES)
        self._stated_size = self._n_inflated = 0
        has_full_header = len(self._input) == _HEADER_BYTES
        if has_full_header and self._input[_EXTRA_FIELD] == _SIZED_HEADER[_EXTRA_FIELD]:
            compressed_size, self._stated_size = _SIZES_STRUCT.unpack_from(
                self._input, len(_SIZED_HEADER)
            )
            self._member_end = start + compressed_size
        self._inflater = (
            zlib.decompressobj(16 + zlib.MAX_WBITS) if self._input else None
        )
        return bool(self._input)

    def _leave_member(self) -> bool:
        """Seek to the member's declared end if a matching gzip trailer is found there."""
        saved_offset = self._file.tell()
        self._file.seek(max(self._member_end - 4, 0))
        if self._file.read(4) != self._stated_size.to_bytes(4, "little"):
            self._file.seek(saved_offset)
            return False
        self._inflater = None
        return True
