"""Open, decompress and decode log files inside Spark tasks.

Python only decodes bytes into blocks of complete lines. Splitting and parsing stay in the JVM.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs as arrow_fs

BLOCK_SCHEMA = "file_path string, block_no bigint, text string"
BLOCK_CHARS = 2**20

_URI = re.compile(r"(?P<root>[A-Za-z][A-Za-z0-9+.-]*://[^/]*)(?P<path>.*)", re.DOTALL)
_LINE_END = re.compile(rb"\r\n?|\n")
_PROBE_BYTES = 2**16
_CHECKSUM_HEADER = b"crc\0"


def is_gzipped(file_path: str) -> bool:
    """Return whether the path has a ``.gz`` extension, ignoring case."""
    return file_path.lower().endswith(".gz")


def split_uri(path: str) -> tuple[str, str]:
    """Split a path into ``scheme://authority`` (empty for a local path) and the remainder."""
    uri_match = _URI.fullmatch(path)
    return (uri_match["root"], uri_match["path"]) if uri_match else ("", path)


def resolve_file_system(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system for an absolute local path or URI, and the path within it."""
    root, path_part = split_uri(path)
    if not root:
        return arrow_fs.LocalFileSystem(), path_part
    file_system, base_path = arrow_fs.FileSystem.from_uri(
        re.sub(r"^s3[an]:", "s3:", root) + "/"
    )
    return file_system, base_path.rstrip("/") + path_part


def is_reachable(path: str) -> bool:
    """Return whether PyArrow supports the path's file system and has the required libraries and credentials."""
    try:
        file_system, fs_path = resolve_file_system(path)
        file_system.get_file_info(fs_path)
    except (OSError, pa.ArrowException):
        return not split_uri(path)[0]
    return True


def is_checksum(file_path: str) -> bool:
    """Return whether a file is a Hadoop ``.name.crc`` checksum file, based on its name and header."""
    if not re.search(r"/\.[^/]+\.crc\Z", file_path):
        return False
    file_system, fs_path = resolve_file_system(file_path)
    with file_system.open_input_file(fs_path) as file:
        return file.read(len(_CHECKSUM_HEADER)) == _CHECKSUM_HEADER


def stored_blocks(file_path: str, file_bytes: bytes) -> Iterator[str]:
    """Yield text blocks from a file whose bytes are stored in a table."""
    return _iter_text_blocks(
        io.BytesIO(file_bytes), is_gzipped(file_path), at_start=True
    )


def range_blocks(file_path: str, start: int, end: int) -> Iterator[str]:
    """Yield blocks of the lines starting in the byte range ``[start, end)``. Gzip files are read in full."""
    file_system, fs_path = resolve_file_system(file_path)
    with file_system.open_input_file(fs_path) as file:
        if is_gzipped(file_path):
            yield from _iter_text_blocks(file, packed=True, at_start=True)
        else:
            aligned_start = _find_line_start(file, start)
            aligned_end = _find_line_start(file, end)
            buffer = io.BytesIO(
                file.read_at(aligned_end - aligned_start, aligned_start)
            )
            yield from _iter_text_blocks(
                buffer, packed=False, at_start=aligned_start == 0
            )


def decode_batches(
    batches: Iterable[pa.RecordBatch],
    blocks_of: Callable[..., Iterator[str]],
    mark_unreadable: bool,
) -> Iterator[pa.RecordBatch]:
    """Call ``blocks_of`` on each row and yield the text blocks in record batches of bounded size."""
    schema = pa.schema(
        [("file_path", pa.string()), ("block_no", pa.int64()), ("text", pa.string())]
    )
    for batch in batches:
        buffer, buffered_chars = [], 0
        for row in batch.to_pylist():
            blocks = _handle_read_errors(
                blocks_of(**row), row["file_path"], mark_unreadable
            )
            for block_no, text in enumerate(blocks):
                buffer.append(
                    {"file_path": row["file_path"], "block_no": block_no, "text": text}
                )
                buffered_chars += len(text or "")
                if buffered_chars >= BLOCK_CHARS:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_chars = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)


def _handle_read_errors(
    blocks: Iterator[str], file_path: str, mark_unreadable: bool
) -> Iterator[str | None]:
    try:
        yield from blocks
    except (gzip.BadGzipFile, EOFError, zlib.error) as error:
        if not mark_unreadable:
            raise OSError(f"Cannot unpack {file_path}: {error}") from error
        yield None


def _iter_text_blocks(data: BinaryIO, packed: bool, at_start: bool) -> Iterator[str]:
    """Yield blocks of complete lines, with line endings normalized to LF."""
    reader = io.TextIOWrapper(
        gzip.open(data) if packed else data, encoding="utf-8", errors="replace"
    )
    block = reader.read(BLOCK_CHARS) + reader.readline()
    if at_start:
        block = block.removeprefix("\ufeff")
    while block:
        yield block.removesuffix("\n")
        block = reader.read(BLOCK_CHARS) + reader.readline()


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the position of the first line starting at or after ``offset``, or the file size if there is none."""
    if offset == 0:
        return 0
    for position in range(offset - 1, file.size(), _PROBE_BYTES):
        # Read one extra byte to detect a CRLF that spans the chunk boundary.
        line_ending = _LINE_END.search(file.read_at(_PROBE_BYTES + 1, position))
        if line_ending and line_ending.start() < _PROBE_BYTES:
            return position + line_ending.end()
    return file.size()
