"""Decode the first sheet of xlsx workbooks on executors, as Spark has no built-in xlsx source.

This module imports nothing from the package, so it can be shipped to executors on its own.
"""

import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from xml.etree import ElementTree

import pyarrow as pa

_CELL_STRUCT = pa.struct([("kind", pa.string()), ("text", pa.string())])
SHEET_ROW_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("sheet_row", pa.int32()),
        ("cells", pa.map_(pa.string(), _CELL_STRUCT)),
        ("reason", pa.string()),
    ]
)

# OOXML cell type codes and the IDs of the built-in date formats.
_CELL_TYPES = {
    "n": "number",
    "b": "boolean",
    "s": "text",
    "str": "text",
    "inlineStr": "text",
}
_DATE_FORMAT_IDS = {"14", "15", "16", "17", "22"}

_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def decode_workbooks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode each ``(file_name, content)`` into sheet rows, or one error row with a ``reason``."""
    for batch in batches:
        for name, content in zip(
            batch["file_name"].to_pylist(), batch["content"], strict=True
        ):
            try:
                decoded = _to_record_batch(name, _read_data_rows(content.as_py()))
            except _CORRUPT_FILE_ERRORS as error:
                decoded = _to_record_batch(
                    name, [{"reason": f"{type(error).__name__}: {error}"}]
                )
            yield decoded


def _to_record_batch(file_name: str, rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [{"file_name": file_name, **row} for row in rows], SHEET_ROW_SCHEMA
    )


def _read_data_rows(content: bytes) -> list[dict]:
    """Return the non-empty rows below the header, with cells keyed by header name.

    Cells without a header are keyed by column number, e.g. '#12'.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        rows = dict(_iter_sheet_rows(archive))
    header = {
        col: text.strip().lower()
        for col, (_, text) in rows.pop(1, {}).items()
        if text.strip()
    }
    if len(set(header.values())) < len(header):
        raise ValueError("a header name is repeated")
    return [
        {
            "sheet_row": row_number,
            "cells": {header.get(col, f"#{col}"): cells[col] for col in cells},
        }
        for row_number, cells in rows.items()
        if cells
    ]


def _iter_sheet_rows(
    archive: zipfile.ZipFile,
) -> Iterator[tuple[int, dict[int, tuple[str, str]]]]:
    """Yield each row's number and non-empty cells, as ``(kind, text)`` keyed by column number."""
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    parts = _read_relationships(archive, workbook_part)
    first_sheet = _find_elements(archive, workbook_part, "{*}sheets/{*}sheet")[0]
    rel_id = {name.rpartition("}")[2]: value for name, value in first_sheet.items()}[
        "id"
    ]
    shared_strings = [
        _extract_text(item)
        for item in _find_elements(archive, parts.get("sharedStrings"), "{*}si")
    ]
    date_styles = _find_date_styles(archive, parts.get("styles"))

    row_number = 0
    for _, row in ElementTree.iterparse(archive.open(parts[rel_id])):
        if row.tag.rpartition("}")[2] != "row":
            continue
        row_number = int(row.get("r", row_number + 1))
        column = 0
        cells = {}
        for cell in row.iterfind("{*}c"):
            column = _parse_column_number(cell.get("r", "")) or column + 1
            type_code = cell.get("t", "n")
            text = cell.findtext("{*}v")
            if type_code == "inlineStr":
                text = "".join(map(_extract_text, cell.iterfind("{*}is")))
            elif type_code == "s" and text:
                text = shared_strings[int(text)]
            if text:
                is_date = type_code == "n" and int(cell.get("s", 0)) in date_styles
                cells[column] = (
                    "date" if is_date else _CELL_TYPES.get(type_code, "other"),
                    text,
                )
        yield row_number, cells
        row.clear()


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the archive paths that a part references, keyed by relationship ID and by type."""
    folder, name = posixpath.split(part)
    paths = {}
    for rel in _find_elements(
        archive, posixpath.join(folder, "_rels", f"{name}.rels"), "*"
    ):
        path = posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
            "/"
        )
        paths[rel.attrib["Id"]] = paths[posixpath.basename(rel.attrib["Type"])] = path
    return paths


def _find_date_styles(archive: zipfile.ZipFile, styles: str | None) -> set[int]:
    date_formats = _DATE_FORMAT_IDS | {
        num_fmt.get("numFmtId")
        for num_fmt in _find_elements(archive, styles, "{*}numFmts/{*}numFmt")
        if re.search(
            "(?i)[dy]",
            re.sub(r'"[^"]*"|\[[^]]*]|\\.', "", num_fmt.get("formatCode", "")),
        )
    }
    cell_styles = _find_elements(archive, styles, "{*}cellXfs/{*}xf")
    return {
        i
        for i, style in enumerate(cell_styles)
        if style.get("numFmtId") in date_formats
    }


def _find_elements(
    archive: zipfile.ZipFile, part: str | None, xpath: str
) -> list[ElementTree.Element]:
    return ElementTree.fromstring(archive.read(part)).findall(xpath) if part else []


def _extract_text(string: ElementTree.Element) -> str:
    """Concatenate a string element's plain and rich text runs, unescaping control characters."""
    runs = [*string.iterfind("{*}t"), *string.iterfind("{*}r/{*}t")]
    text = "".join(run.text or "" for run in runs)
    return re.sub("_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
