"""Unoptimized reference reader for delivery folders, built on the standard library and used to verify the Spark load."""

import csv
import io
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Iterator
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq

from tallyframe.functions.csv_text import MISSING_TOKENS
from tallyframe.survey.schema import RESPONSE_SCHEMA

_CONVERTERS = {
    "bigint": int,
    "double": float,
    "string": str,
    "timestamp": lambda text: datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(
        tzinfo=UTC
    ),
}


def _read_preferred_file(files: dict[str, bytes]) -> tuple[str, bytes]:
    if "responses.csv" in files:
        return "csv", files["responses.csv"]
    if "archive.zip" not in files:
        return "no_data", b""
    try:
        return "zip", zipfile.ZipFile(io.BytesIO(files["archive.zip"])).read(
            "responses.csv"
        )
    except KeyError:
        return "member_missing", b""
    except (zipfile.BadZipFile, zlib.error):
        return "unreadable_archive", b""


def cast_record(record: dict) -> dict | None:
    try:
        raw_values = {field: record.get(field.name) or "" for field in RESPONSE_SCHEMA}
        return {
            field.name: (
                None
                if text in MISSING_TOKENS
                else _CONVERTERS[field.dataType.simpleString()](text)
            )
            for field, text in raw_values.items()
        }
    except ValueError:
        return None


def iter_selected_files(path: Path) -> Iterator[tuple[str, str, bytes]]:
    """Yield (folder, status, selected file content) for each delivery folder."""
    files_by_folder = defaultdict(dict)
    for file in pq.read_table(path).to_pylist():
        folder, name = (
            file["file_path"].split("/", 1)
            if "/" in file["file_path"]
            else ("", file["file_path"])
        )
        files_by_folder[folder][name] = file["content"]
    return (
        (folder, *_read_preferred_file(files))
        for folder, files in files_by_folder.items()
    )


def _parse_strict_record(text: str, pos: int) -> tuple[int, list[str]] | None:
    """Parse one RFC 4180 record character by character. Return (end offset, fields), or None if it is malformed."""
    fields, state = [""], "start"
    while pos < len(text) and (
        state == "quoted" or not text.startswith(("\n", "\r\n"), pos)
    ):
        char, pos = text[pos], pos + 1
        if char == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "closed" if state == "quoted" else "quoted"
        elif state == "quoted":
            fields[-1] += char
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif state == "closed" or char in '"\r':
            return None
        else:
            fields[-1], state = fields[-1] + char, "plain"
    return None if state == "quoted" else (pos, fields)


def reference_parse_records(text: str) -> Iterator[tuple[int, str, list[str] | None]]:
    """Yield (starting line number, text, fields) for each record. ``fields`` is None for a malformed line."""
    pos, line_no = 0, 1
    while pos < len(text):
        line_end = text.find("\n", pos)
        fallback_end = (
            len(text)
            if line_end < 0
            else line_end - text.startswith("\r", line_end - 1)
        )
        end, fields = _parse_strict_record(text, pos) or (fallback_end, None)
        if end > pos:
            yield line_no, text[pos:end], fields
        line_no += text.count("\n", pos, end) + 1
        pos = end + 1 + text.startswith("\r", end)


def iter_validated_records(
    path: Path,
) -> Iterator[tuple[str, int, str, str | None, str | None, dict]]:
    """Yield (folder, line_no, text, reason, bad_column, fields by name) for every record."""
    for folder, _, content in iter_selected_files(path):
        records = reference_parse_records(content.decode("utf-8-sig"))
        *_, header = next(records, [[]])
        for line_no, text, fields in records:
            row = dict(zip(header, fields or []))
            bad_column = (
                next((name for name in row if not cast_record({name: row[name]})), None)
                if not cast_record(row)
                else None
            )
            parse_error = (
                "broken_quoting"
                if fields is None
                else "too_many_fields" if len(fields) > len(header) else None
            )
            yield folder, line_no, text, parse_error or bad_column and "bad_value", (
                None if parse_error else bad_column
            ), row


def reference_rejected_records(path: Path) -> list[tuple]:
    """Return (folder, line_no, text, reason, bad_column) for the rejected records."""
    return [record[:5] for record in iter_validated_records(path) if record[3]]


def reference_read_deliveries(path: Path) -> tuple[list[dict], list[tuple]]:
    """Return the accepted responses (with ``folder`` as the first key) and the manifest. Assumes valid CSV quoting."""
    responses, manifest = [], []
    for folder, status, content in iter_selected_files(path):
        records = [
            cast_record(record)
            for record in csv.DictReader(
                io.StringIO(content.decode("utf-8-sig"), newline="")
            )
        ]
        responses += [{"folder": folder} | record for record in records if record]
        manifest.append(
            (folder, status, len(records) - records.count(None), records.count(None))
        )
    return responses, manifest
