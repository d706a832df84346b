"""Review workbooks (.xlsx) read and written with the standard library.

Spark has no spreadsheet source, so a folder of workbooks is read with the
``binaryFile`` source (one row per file) and each file is parsed inside a
task: the zip's workbook part names the sheets, its relationships locate the
chosen sheet, and cells are decoded from shared strings, inline strings and
numbers.  Cells may be sparse; a missing cell is null.  Parallelism is one
task per workbook.

Cell text follows the Office Open XML rules: characters that XML cannot
carry are written as ``_xHHHH_`` and a literal ``_x`` before four hex digits
and an underscore is escaped as ``_x005F_``.
"""

from __future__ import annotations

import io
import os
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..session import ship_package

# Name of the review sheet ("classified data summary") and its header:
# gid, day, headline title, assigned class, "is it wrong?", correct class.
REVIEW_SHEET = "分类数据汇总"
REVIEW_HEADER = ("gid", "ds", "新闻标题", "分类", "是否异常", "正确分类")
# Our column names for those header cells, in the same order.
REVIEW_COLUMNS = ("gid", "ds", "title", "assigned", "flag", "corrected")

REVIEW_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("row_no", LongType(), False),
        StructField("gid", LongType(), True),
        StructField("ds", StringType(), True),
        StructField("title", StringType(), True),
        StructField("assigned", StringType(), True),
        StructField("flag", StringType(), True),
        StructField("corrected", StringType(), True),
    ]
)

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_REL_ID = "{%s}id" % _NS["r"]
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    """Concatenated <t> text of a shared or inline string (rich runs included)."""
    return "".join(t.text or "" for t in node.iter("{%s}t" % _NS["m"]))


def _sheet_path(zf: zipfile.ZipFile, sheet: str) -> str:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rid = None
    for s in book.iterfind("m:sheets/m:sheet", _NS):
        if s.get("name") == sheet:
            rid = s.get(_REL_ID)
    if rid is None:
        raise ValueError(f"workbook has no sheet named {sheet!r}")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iterfind("pr:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise ValueError(f"sheet {sheet!r} has no part in the workbook")


def read_sheet_rows(content: bytes, sheet: str) -> list[tuple[int, list]]:
    """(sheet row number, cell values by column) for every row of a named sheet."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in zf.namelist():
        sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
        shared = [_unescape(_text_of(si)) for si in sst.iterfind("m:si", _NS)]
    root = ET.fromstring(zf.read(_sheet_path(zf, sheet)))
    rows = []
    for row in root.iterfind("m:sheetData/m:row", _NS):
        values: dict[int, object] = {}
        for c in row.iterfind("m:c", _NS):
            col = _column_index(_CELL_REF.match(c.get("r")).group(1))
            kind = c.get("t", "n")
            v = c.find("m:v", _NS)
            if kind == "s":
                values[col] = shared[int(v.text)]
            elif kind == "inlineStr":
                values[col] = _unescape(_text_of(c.find("m:is", _NS)))
            elif kind in ("str", "e"):
                values[col] = _unescape(v.text or "") if v is not None else None
            elif kind == "b":
                values[col] = None if v is None else v.text == "1"
            else:
                values[col] = None if v is None or v.text is None else _number(v.text)
        width = max(values) + 1 if values else 0
        rows.append((int(row.get("r")), [values.get(i) for i in range(width)]))
    return rows


def _number(text: str):
    if re.fullmatch(r"-?\d+", text):
        return int(text)
    x = float(text)
    return int(x) if x.is_integer() else x


def _as_string(v) -> str | None:
    if v is None:
        return None
    return v if isinstance(v, str) else str(v)


def _as_long(v) -> int | None:
    if v is None or v == "":
        return None
    return int(v) if not isinstance(v, str) else int(float(v))


def parse_review_workbook(file_name: str, content: bytes, sheet: str = REVIEW_SHEET) -> pd.DataFrame:
    """Rows of the review sheet, mapped to columns by header name."""
    rows = read_sheet_rows(content, sheet)
    out = {name: [] for name in REVIEW_SCHEMA.fieldNames()}
    if not rows:
        return pd.DataFrame(out)
    header_r, header = rows[0]
    position = {str(h): i for i, h in enumerate(header) if h is not None}
    missing = [h for h in REVIEW_HEADER if h not in position]
    if missing:
        raise ValueError(f"{file_name}: review sheet lacks columns {missing}")
    for r, cells in rows[1:]:
        if all(c is None for c in cells):
            continue
        get = {col: (cells[position[h]] if position[h] < len(cells) else None) for h, col in zip(REVIEW_HEADER, REVIEW_COLUMNS)}
        out["file_name"].append(file_name)
        out["row_no"].append(r - header_r)
        out["gid"].append(_as_long(get["gid"]))
        for col in REVIEW_COLUMNS[1:]:
            out[col].append(_as_string(get[col]))
    frame = pd.DataFrame(out)
    frame["gid"] = frame["gid"].astype("Int64")
    return frame


def parse_sheet(
    file_name: str, content: bytes, sheet: str, schema: StructType, header_map: dict[str, str]
) -> pd.DataFrame:
    """Rows of any named sheet: header cells mapped to schema fields by ``header_map``.

    ``file_name`` and ``row_no`` are filled when the schema has them; other
    fields take the cell under their header, cast to the field's type.
    """
    rows = read_sheet_rows(content, sheet)
    out = {f.name: [] for f in schema.fields}
    if not rows:
        return pd.DataFrame(out)
    header_r, header = rows[0]
    position = {str(h): i for i, h in enumerate(header) if h is not None}
    missing = [h for h in header_map if h not in position]
    if missing:
        raise ValueError(f"{file_name}: sheet {sheet!r} lacks columns {missing}")
    for r, cells in rows[1:]:
        if all(c is None for c in cells):
            continue
        for f in schema.fields:
            if f.name == "file_name":
                out[f.name].append(file_name)
            elif f.name == "row_no" and "row_no" not in header_map.values():
                out[f.name].append(r - header_r)
            else:
                h = next(k for k, v in header_map.items() if v == f.name)
                v = cells[position[h]] if position[h] < len(cells) else None
                out[f.name].append(_as_long(v) if isinstance(f.dataType, LongType) else _as_string(v))
    frame = pd.DataFrame(out)
    for f in schema.fields:
        if isinstance(f.dataType, LongType):
            frame[f.name] = frame[f.name].astype("Int64")
    return frame


def read_workbook_sheet(
    spark: SparkSession, folder: str, sheet: str, schema: StructType, header_map: dict[str, str]
) -> DataFrame:
    """One named sheet from every workbook (*.xlsx) of a folder, as one table.

    ``header_map`` maps header cells to schema fields; a ``file_name`` field
    receives the workbook's name and a ``row_no`` field the 1-based data row.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                yield parse_sheet(os.path.basename(path), bytes(content), sheet, schema, header_map)

    return files.select("path", "content").mapInPandas(parse, schema)


# Header cell and row number of the class-list sheet ("share of errors per class").
CLASS_LIST_SHEET = "分类错误率占比"
CLASS_LIST_HEADER = {"所有分类": "label"}
CLASS_LIST_SCHEMA = StructType(
    [StructField("file_name", StringType(), False), StructField("row_no", LongType(), False), StructField("label", StringType(), True)]
)


def read_review_workbooks(spark: SparkSession, folder: str, sheet: str = REVIEW_SHEET) -> DataFrame:
    """All review workbooks (*.xlsx) of a folder as one table with a declared schema."""
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                yield parse_review_workbook(os.path.basename(path), bytes(content), sheet)

    return files.select("path", "content").mapInPandas(parse, REVIEW_SCHEMA)


# ---- writing -------------------------------------------------------------

_XML_BAD = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")
_LITERAL_ESCAPE = re.compile(r"_(x[0-9A-Fa-f]{4}_)")


def _cell_text(s: str) -> str:
    s = _LITERAL_ESCAPE.sub(r"_x005F_\1", s)
    s = _XML_BAD.sub(lambda m: "_x%04X_" % ord(m.group(0)), s)
    return escape(s, {"\r": "&#13;"})


def _col_letters(i: int) -> str:
    out = ""
    i += 1
    while i:
        i, rem = divmod(i - 1, 26)
        out = chr(65 + rem) + out
    return out


def workbook_bytes(sheet: str, header: Sequence[str], rows: Sequence[Sequence[object]]) -> bytes:
    """A minimal .xlsx with one sheet: strings as shared strings, integers as numbers."""
    strings: dict[str, int] = {}

    def sst_index(s: str) -> int:
        if s not in strings:
            strings[s] = len(strings)
        return strings[s]

    xml_rows = []
    for r, values in enumerate([list(header), *rows], start=1):
        cells = []
        for i, v in enumerate(values):
            ref = f"{_col_letters(i)}{r}"
            if v is None:
                continue
            if isinstance(v, (int,)) and not isinstance(v, bool):
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="s"><v>{sst_index(str(v))}</v></c>')
        xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    m = _NS["m"]
    sheet_xml = f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{m}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    sst = "".join(f'<si><t xml:space="preserve">{_cell_text(s)}</t></si>' for s in strings)
    sst_xml = f'<?xml version="1.0" encoding="UTF-8"?><sst xmlns="{m}" count="{len(strings)}" uniqueCount="{len(strings)}">{sst}</sst>'
    book_xml = (
        f'<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="{m}" xmlns:r="{_NS["r"]}">'
        f'<sheets><sheet name="{escape(sheet)}" sheetId="1" r:id="rId1"/></sheets></workbook>'
    )
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    book_rels = (
        f'<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="{_NS["pr"]}">'
        f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Type="{rel}/sharedStrings" Target="sharedStrings.xml"/></Relationships>'
    )
    root_rels = (
        f'<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="{_NS["pr"]}">'
        f'<Relationship Id="rId1" Type="{rel}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
    )
    ct = "application/vnd.openxmlformats-officedocument.spreadsheetml"
    types = (
        '<?xml version="1.0" encoding="UTF-8"?>'
        '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{ct}.sheet.main+xml"/>'
        f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{ct}.worksheet+xml"/>'
        f'<Override PartName="/xl/sharedStrings.xml" ContentType="{ct}.sharedStrings+xml"/></Types>'
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("[Content_Types].xml", types)
        zf.writestr("_rels/.rels", root_rels)
        zf.writestr("xl/workbook.xml", book_xml)
        zf.writestr("xl/_rels/workbook.xml.rels", book_rels)
        zf.writestr("xl/worksheets/sheet1.xml", sheet_xml)
        zf.writestr("xl/sharedStrings.xml", sst_xml)
    return buf.getvalue()


def local_path(path: str) -> str:
    """A path for ordinary file I/O: ``file:`` URIs become plain paths, other schemes are refused."""
    if path.startswith("file://"):
        return path[len("file://") :]
    if path.startswith("file:"):
        return path[len("file:") :]
    if re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://", path):
        raise ValueError(f"workbooks are written with file I/O; {path!r} needs a mounted path")
    return path


def export_review_workbooks(review: DataFrame, folder: str, sheet: str = REVIEW_SHEET) -> int:
    """Write one review workbook per ``file_name`` into ``folder``; returns the count.

    Each workbook is built by the task holding that file's rows (grouped by
    file_name) and written with ordinary file I/O, so ``folder`` must be a
    path every executor can write to.
    """
    cols = ["file_name", "row_no", *REVIEW_COLUMNS]
    folder = local_path(folder)

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("row_no")
        name = pdf["file_name"].iloc[0]
        rows = [
            [None if pd.isna(v) else (int(v) if c == "gid" else v) for c, v in zip(REVIEW_COLUMNS, rec)]
            for rec in pdf[list(REVIEW_COLUMNS)].itertuples(index=False)
        ]
        data = workbook_bytes(sheet, REVIEW_HEADER, rows)
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
        return pd.DataFrame({"file_name": [name], "n_rows": [len(rows)]})

    ship_package(review.sparkSession)
    written = review.select(*cols).groupBy("file_name").applyInPandas(build, "file_name string, n_rows long")
    return written.count()
