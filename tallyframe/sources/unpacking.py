"""Executor-side steps of a delivery load: list folders, unzip files if needed, and split them at record boundaries.

Spark has no built-in support for these steps. Records and fields are parsed and cast afterwards, in the JVM.
"""

import codecs
import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs

from tallyframe.functions.csv_text import (
    FIELD_PATTERN,
    NEXT_RECORD_PATTERN,
    RECORD_PATTERN,
)
from tallyframe.runtime import register_module_by_value

register_module_by_value(__name__)

Opener = Callable[[], BinaryIO]

BLOCK_BYTES = 512 * 1024
LISTING_SCHEMA = pa.schema([("file_path", pa.string())])
BLOCK_SCHEMA = pa.schema(
    [
        ("folder", pa.string()),
        ("status", pa.string()),
        ("header", pa.string()),
        ("first_line", pa.int64()),
        ("text", pa.string()),
    ]
)

_OPEN_QUOTE_PATTERN = rf'(?:{FIELD_PATTERN},)*+(?:"[^"]*+")*+"[^"]*+\Z'
_INCOMPLETE_RECORD_PATTERN = re.compile(_OPEN_QUOTE_PATTERN.encode())
_COMPLETE_RECORD_PATTERN = re.compile(rf"{RECORD_PATTERN}(?:\r?\n)?\Z".encode())
# Matches unquoted lines, valid records and malformed lines, stopping at a record that more input could complete.
_TERMINATED_RECORDS_PATTERN = re.compile(
    rf'(?:[^"\n]*+\n|{RECORD_PATTERN}\r?\n|(?!{_OPEN_QUOTE_PATTERN})[^\n]*+\n)*+'.encode()
)
_HEADER_PATTERN = re.compile(rf"(?:\r?\n)*+{NEXT_RECORD_PATTERN}".encode())
# Exceptions that zipfile raises for corrupt or encrypted members and unsupported compression methods.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def list_folders(
    batches: Iterable[pa.RecordBatch], root: fs.FileSystem
) -> Iterator[pa.RecordBatch]:
    """Yield each input path, plus the entries of those that are directories. Directory paths end in a slash."""
    for batch in batches:
        yield pa.record_batch(batch.columns, LISTING_SCHEMA)
        for path in batch["file_path"].to_pylist():
            if path.endswith("/"):
                entries = root.get_file_info(fs.FileSelector(path.removesuffix("/")))
                paths = [
                    entry.path + "/" * (entry.type == fs.FileType.Directory)
                    for entry in entries
                ]
                yield pa.record_batch([paths], LISTING_SCHEMA)


def _scan_to_record_end(lookahead: BinaryIO) -> int:
    """Scan from inside a quoted field without buffering. Return the record's remaining byte count, or 0 if malformed."""
    num_bytes = 0
    for line in lookahead:
        num_bytes += len(line)
        if not _INCOMPLETE_RECORD_PATTERN.match(b'"' + line):
            return num_bytes if _COMPLETE_RECORD_PATTERN.match(b'"' + line) else 0
    return 0


def split_csv_blocks(
    open_file: Opener, block_bytes: int = BLOCK_BYTES
) -> Iterator[bytes]:
    """Split CSV bytes into blocks at record boundaries, stripping any byte order mark.

    If a block ends inside a quoted field, a second reader looks ahead for the end of the record. This supports records
    of any length without buffering the rest of the file after an unclosed quote.
    """
    with open_file() as stream, open_file() as lookahead:
        block = stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
        while block := block + stream.read(block_bytes) + stream.readline():
            if len(block) >= block_bytes and _TERMINATED_RECORDS_PATTERN.match(
                block
            ).end() < len(block):
                lookahead.seek(stream.tell())
                block += stream.read(_scan_to_record_end(lookahead))
            yield block
            block = b""


def open_member(open_archive: Opener, member: str) -> tuple[str, Opener]:
    """Return a status and an opener for a ZIP archive member. On failure, the opener returns an empty stream."""
    try:
        with open_archive() as file, zipfile.ZipFile(file) as archive:
            if member not in archive.namelist():
                return "member_missing", io.BytesIO
            # Corruption may only surface in the final CRC check, so read the whole member before using any record.
            with archive.open(member) as member_stream:
                first_block = member_stream.read(BLOCK_BYTES)
                if len(first_block) < BLOCK_BYTES:
                    return "zip", partial(io.BytesIO, first_block)
                while member_stream.read(BLOCK_BYTES):
                    pass
        return "zip", lambda: zipfile.ZipFile(open_archive()).open(member)
    except _ARCHIVE_ERRORS:
        return "unreadable_archive", io.BytesIO


def _open_delivery_file(
    file: dict, member: str, root: fs.FileSystem | None
) -> tuple[str, Opener]:
    def open_file() -> BinaryIO:
        return (
            io.BufferedReader(root.open_input_file(file["file_path"]))
            if root
            else io.BytesIO(file["content"])
        )

    if file["is_archive"]:
        return open_member(open_file, member)
    try:
        open_file().close()
    except (FileNotFoundError, PermissionError):
        return "unreadable_file", io.BytesIO
    return "csv", open_file


def _iter_file_blocks(folder: str, status: str, open_file: Opener) -> Iterator[dict]:
    """Yield a file's blocks. There is always at least one, and only the first includes the status."""
    blocks = split_csv_blocks(open_file)
    first_block = next(blocks, b"")
    header = _HEADER_PATTERN.match(first_block)
    metadata = {"folder": folder, "header": header[1].decode(errors="replace")}
    line_no = header[0].count(b"\n") + 1
    for block_index, block in enumerate(chain([first_block[header.end() :]], blocks)):
        text = block.decode(errors="replace")
        yield metadata | {
            "status": None if block_index else status,
            "first_line": line_no,
            "text": text,
        }
        line_no += block.count(b"\n")


def unpack_files(
    batches: Iterable[pa.RecordBatch], member: str, root: fs.FileSystem | None
) -> Iterator[pa.RecordBatch]:
    """Expand (folder, is_archive, file_path) rows into blocks, reading from ``root`` or else the ``content`` column."""
    buffer, buffer_size = [], 0
    for batch in batches:
        for file in batch.to_pylist():
            for block in _iter_file_blocks(
                file["folder"], *_open_delivery_file(file, member, root)
            ):
                buffer.append(block)
                buffer_size += (
                    len(block["folder"]) + len(block["header"]) + len(block["text"])
                )
                if buffer_size >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, BLOCK_SCHEMA)
                    buffer, buffer_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, BLOCK_SCHEMA)
