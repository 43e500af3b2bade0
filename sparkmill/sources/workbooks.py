"""Read many spreadsheet workbooks (.xlsx) into one typed table.

Spark has no spreadsheet source, so each workbook is one input row of a
``binaryFile`` scan and is unpacked on an executor with the standard library
(an .xlsx file is a zip of XML parts). One sheet is read, the first or one
chosen by name, and its first row names the columns; cells are converted to the
declared schema. Dates are stored as numbers of days and told from other numbers
by the cell's format. Work scales with the number of workbooks.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import zipfile
import xml.etree.ElementTree as ET

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")

# Built-in number formats that show dates or times, and what else marks a format as one:
# a letter for a part of a date that stands neither in quotes nor in brackets.
DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_NOT_DATE_PARTS = re.compile(r'"[^"]*"|\\.|_.|\*.|\[(?!h+\]|m+\]|s+\])[^\]]*\]', re.I)


def _unescape(text: str) -> str:
    """Undo the spreadsheet escaping of control characters (``_x000D_`` and the like)."""
    return _ESCAPE.sub(lambda m: chr(int(m.group(1), 16)), text)


def _text_of(node) -> str:
    """Concatenated text of a string item: plain ``<t>`` or rich-text runs."""
    return "".join(t.text or "" for t in node.iter(f"{MAIN}t"))


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """The cell styles that show a number as a date or time."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")): _NOT_DATE_PARTS.sub("", f.get("formatCode", "")).lower()
              for f in root.iter(f"{MAIN}numFmt")}
    dates = DATE_FORMATS - custom.keys() | {i for i, code in custom.items() if code != "general" and set(code) & set("dmyhs")}
    return {i for i, xf in enumerate(root.findall(f"{MAIN}cellXfs/{MAIN}xf")) if int(xf.get("numFmtId", 0)) in dates}


def _sheet_path(z: zipfile.ZipFile, book: ET.Element, sheet: str | None) -> str:
    sheets = book.findall(f"{MAIN}sheets/{MAIN}sheet")
    chosen = [s for s in sheets if sheet is None or s.get("name", "").lower() == sheet.lower()]
    if not chosen:
        raise ValueError(f"no sheet {sheet!r}, only {[s.get('name') for s in sheets]}")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(f"{PKG_REL}Relationship")
                  if r.get("Id") == chosen[0].get(f"{DOC_REL}id"))
    return target.lstrip("/") if target.startswith("/") else "xl/" + target


def sheet_rows(data: bytes, sheet: str | None = None):
    """Yield each row of a sheet as a {column index: value} dict, in sheet order.

    ``sheet`` is a name, compared as spreadsheets do without regard to case; by
    default the first sheet is read. Values are texts, but for dates, which come
    as ``datetime`` to the nearest second.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        book = ET.fromstring(z.read("xl/workbook.xml"))
        settings = book.find(f"{MAIN}workbookPr")
        since_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        start = dt.datetime(1904, 1, 1) if since_1904 else dt.datetime(1899, 12, 30)
        dates = _date_styles(z)
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_unescape(_text_of(si)) for si in sst.iter(f"{MAIN}si")]
        columns = {}
        with z.open(_sheet_path(z, book, sheet)) as cells_xml:
            for _, row in ET.iterparse(cells_xml):
                if row.tag != f"{MAIN}row":
                    continue
                cells, at = {}, -1
                for c in row.iter(f"{MAIN}c"):
                    kind = c.get("t", "n")
                    v = c.find(f"{MAIN}v")
                    if kind == "s":
                        value = shared[int(v.text)] if v is not None else None
                    elif kind == "inlineStr":
                        node = c.find(f"{MAIN}is")
                        value = _unescape(_text_of(node)) if node is not None else None
                    elif kind == "e" or v is None or v.text is None:
                        value = None
                    elif kind == "n" and int(c.get("s", 0)) in dates:
                        value = start + dt.timedelta(seconds=round(float(v.text) * 86400))
                    elif kind == "d":
                        value = dt.datetime.fromisoformat(v.text).replace(tzinfo=None)
                    else:
                        value = _unescape(v.text) if kind == "str" else v.text
                    # Some writers leave out references: such a cell follows the one before it.
                    if ref := c.get("r"):
                        letters = ref.rstrip("0123456789")
                        if letters not in columns:
                            columns[letters] = _column_index(letters)
                        at = columns[letters]
                    else:
                        at += 1
                    cells[at] = value
                row.clear()
                yield cells


def _convert(value, kind: str):
    if value is None:
        return None
    if kind == "timestamp":
        found = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(value)
        return found if found.tzinfo else found.replace(tzinfo=dt.timezone.utc)
    if isinstance(value, dt.datetime):
        value = value.isoformat(" ")
    if kind == "string":
        return value
    if kind in ("int", "bigint"):
        try:
            return int(value)
        except ValueError:
            return int(float(value))
    if kind == "double":
        return float(value)
    if kind == "boolean":
        return value.strip().lower() in ("1", "true")
    return value


def workbook_batches(batches, fields, sheet=None):
    """``mapInArrow`` body: workbook bytes to typed rows of ``fields`` [(name, kind)]."""
    import pyarrow as pa
    arrow = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "double": pa.float64(),
             "boolean": pa.bool_(), "timestamp": pa.timestamp("us", "UTC")}
    schema = pa.schema([(n, arrow[k]) for n, k in fields])
    for batch in batches:
        for data in batch.column("content").to_pylist():
            out = {n: [] for n, _ in fields}
            header = None
            for cells in sheet_rows(data, sheet):
                if header is None:
                    header = {i: str(v) for i, v in cells.items() if v is not None}
                    position = {name: i for i, name in header.items()}
                    continue
                if not any(v is not None for v in cells.values()):
                    continue
                for name, kind in fields:
                    i = position.get(name)
                    out[name].append(_convert(cells.get(i) if i is not None else None, kind))
            yield pa.RecordBatch.from_pydict(out, schema=schema)


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_workbooks(spark: SparkSession, path: str, schema: str | T.StructType,
                   name_glob: str = "*.xlsx", sheet: str | None = None) -> DataFrame:
    """Union of one sheet of all workbooks under ``path``, cast to ``schema``.

    ``sheet`` names the sheet; by default it is each workbook's first. A workbook
    without that sheet raises an error. Date cells are taken as UTC and become
    timestamps, or text in a text column; text in a timestamp column must be an
    ISO date and time.
    """
    st = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = [(f.name, f.dataType.simpleString()) for f in st.fields]
    books = (spark.read.format("binaryFile").option("pathGlobFilter", name_glob).load(path)
             .select("content"))
    return books.mapInArrow(lambda it: workbook_batches(it, fields, sheet), st)
