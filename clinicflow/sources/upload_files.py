"""Reading uploaded visit files (CSV and the first sheet of XLSX workbooks) as text rows.

Files are listed with the ``binaryFile`` source (batch or streaming) and parsed inside tasks
with ``mapInPandas``, one file at a time, so work spreads across executors by file and no file
passes through the driver. Every value is kept as text: no type inference, leading zeros and
Unicode survive, an empty cell is null. Each row records its file and its line (the header is
line 1). Files with another extension, empty files and files lacking a required column give
no rows; :func:`file_status` reports why.

Files land as ``<landing>/<folder>/<name>`` or directly in the landing folder. The whole path
identifies one upload.
"""

from __future__ import annotations

import csv
import datetime as _dt
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from clinicflow.session import ship_package
from clinicflow.sources.uploads import ACCEPTED_EXTENSIONS, UPLOAD_COLUMNS, contract_message

#: Size of the uploads that a stream takes at once. A batch costs about the same for few small files as for many.
BATCH_BYTES = 1 << 30

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
ROW_SCHEMA = "upload string, source_file string, line_no long, " + ", ".join(f"{c} string" for c in UPLOAD_COLUMNS)
STATUS_SCHEMA = "upload string, source_file string, accepted boolean, message string, rows long"

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Built-in spreadsheet number formats that display dates.
_DATE_FORMAT_IDS = set(range(14, 23)) | set(range(45, 48))
_EXCEL_EPOCH = _dt.date(1899, 12, 30)


def split_path(path: str, landing: str) -> tuple[str, str]:
    """(path under the landing folder, file name) of a landed file.

    The path is what tells uploads apart. The name leaves out the first folder, if there is one.
    """
    p = re.sub(r"^file:(//)?", "", path)
    root = re.sub(r"^file:(//)?", "", landing).rstrip("/") + "/"
    rel = p[p.find(root) + len(root):] if root in p else p.rsplit("/", 1)[-1]
    return rel, rel.partition("/")[2] or rel


def csv_records(text: str) -> Iterator[tuple[int, list[str | None]]]:
    """Each record of a CSV text with its line; a record counts as one line however many its cells span.

    Lines end in LF or CRLF; another carriage return is part of its cell. Blank lines count but give no
    record. An unquoted empty cell is null, a quoted one the empty string.
    """
    csv.field_size_limit(len(text) + 1)
    # The parser would end a line at any carriage return, so a character that the text lacks stands for them.
    mark = next(c for c in map(chr, range(0xE000, 0x110000)) if c not in text) if "\r" in text else ""
    text = re.sub(r"\r(?!\n)", mark, text)
    reader = csv.reader(io.StringIO(text, newline=""), quotechar='"', doublequote=True, strict=False,
                        quoting=csv.QUOTE_NOTNULL)
    for line, record in enumerate(reader, start=1):
        if record and record != [None]:
            yield line, [cell and cell.replace(mark, "\r") for cell in record] if mark else record


def parse_csv(content: bytes) -> tuple[list[str], list[list[str | None]], list[int]]:
    """Header, rows and the line of each."""
    records = csv_records(content.decode("utf-8-sig"))
    _, header = next(records, (0, []))
    body = list(records)
    return [(h or "").strip() for h in header], [r for _, r in body], [n for n, _ in body]


def _excel_date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    try:
        root = ET.fromstring(z.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    for fmt in root.findall("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", "")).lower()
        custom[int(fmt.get("numFmtId"))] = bool(re.search(r"[dmy]", code))
    out = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
            out.add(i)
    return out


def _first_sheet(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise ValueError("workbook has no first sheet")


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _number_text(v: str) -> str:
    try:
        f = float(v)
    except ValueError:
        return v
    return str(int(f)) if f.is_integer() and "e" not in v.lower() else v


def parse_xlsx(content: bytes) -> tuple[list[str], list[list[str | None]], list[int]]:
    """Header, rows and row numbers of the first sheet; date cells rendered yyyy-MM-dd."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        dates = _excel_date_styles(z)
        sheet = ET.fromstring(z.read(_first_sheet(z)))
    table = []
    for row in sheet.findall("m:sheetData/m:row", _NS):
        values = {}
        for c in row.findall("m:c", _NS):
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "s":
                text = shared[int(v.text)] if v is not None else None
            elif kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            elif v is None:
                text = None
            elif kind in ("str", "b", "e"):
                text = v.text
            elif int(c.get("s", "0")) in dates:
                text = (_EXCEL_EPOCH + _dt.timedelta(days=int(float(v.text)))).isoformat()
            else:
                text = _number_text(v.text)
            values[_column_index(c.get("r"))] = text
        width = max(values) + 1 if values else 0
        table.append((int(row.get("r")), [values.get(i) for i in range(width)]))
    if not table:
        return [], [], []
    header = [(h or "").strip() for h in table[0][1]]
    return header, [r for _, r in table[1:]], [n for n, _ in table[1:]]


def _refusal(name: str, content: bytes) -> str | None:
    lower = name.lower()
    if not any(lower.endswith(ext) for ext in ACCEPTED_EXTENSIONS):
        return "Unsupported file format. Use CSV or Excel (xlsx)"
    if not content:
        return "Empty file"
    return None


def _parse(name: str, content: bytes):
    """(header, rows, line numbers) of one file."""
    if name.lower().endswith(".csv"):
        return parse_csv(content)
    return parse_xlsx(content)


def _rows_of_files(landing: str):
    def run(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                upload, name = split_path(path, landing)
                content = bytes(content) if content is not None else b""
                if _refusal(name, content):
                    continue
                header, rows, lines = _parse(name, content)
                if contract_message(header) or not header:
                    continue
                pos = {h: i for i, h in enumerate(header)}
                for r, line in zip(rows, lines):
                    rec = {"upload": upload, "source_file": name, "line_no": line}
                    for c in UPLOAD_COLUMNS:
                        i = pos.get(c)
                        rec[c] = r[i] if i is not None and i < len(r) else None
                    out.append(rec)
            yield pd.DataFrame(out, columns=["upload", "source_file", "line_no", *UPLOAD_COLUMNS])
    return run


def _status_of_files(landing: str):
    def run(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                upload, name = split_path(path, landing)
                content = bytes(content) if content is not None else b""
                message = _refusal(name, content)
                n = 0
                if message is None:
                    header, rows, _ = _parse(name, content)
                    message = contract_message(header) if header else "Empty file"
                    n = len(rows)
                out.append({"upload": upload, "source_file": name, "accepted": message is None,
                            "message": message, "rows": n})
            yield pd.DataFrame(out, columns=["upload", "source_file", "accepted", "message", "rows"])
    return run


def list_files(spark: SparkSession, landing: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing)
            .select("path", "content"))


def parse_upload_files(files: DataFrame, landing: str) -> DataFrame:
    """Text rows of accepted upload files (works on batch and streaming file listings)."""
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInPandas(_rows_of_files(landing), ROW_SCHEMA)


def read_upload_files(spark: SparkSession, landing: str) -> DataFrame:
    return parse_upload_files(list_files(spark, landing), landing)


def file_status(files: DataFrame, landing: str) -> DataFrame:
    """One row per landed file: accepted or refused with the reason, and its data row count."""
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInPandas(_status_of_files(landing), STATUS_SCHEMA)


def stream_upload_files(spark: SparkSession, landing: str, files_per_trigger: int | None = None,
                        bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """A streaming frame of landed upload files, oldest first.

    A micro-batch takes files of ``bytes_per_trigger`` in all, or ``files_per_trigger`` files if that is given.
    """
    limit = ("maxBytesPerTrigger", bytes_per_trigger) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
            .option("recursiveFileLookup", "true").option(*limit)
            .load(landing))
