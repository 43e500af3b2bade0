"""Build small .xlsx workbooks for reader tests (shared and inline strings, numbers, gaps)."""

import io
import zipfile
from xml.sax.saxutils import escape

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def _col(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _sheet(rows, shared):
    out = []
    for n, row in enumerate(rows, start=1):
        cells = []
        for i, v in enumerate(row):
            ref = f"{_col(i)}{n}"
            if v is None:
                continue
            if isinstance(v, str) and v in shared:
                cells.append(f'<c r="{ref}" t="s"><v>{shared.index(v)}</v></c>')
            elif isinstance(v, tuple):  # (number, cell style)
                cells.append(f'<c r="{ref}" s="{v[1]}"><v>{v[0]}</v></c>')
            elif isinstance(v, str):
                cells.append(f'<c r="{ref}" t="inlineStr"><is><r><t xml:space="preserve">{escape(v[:1])}</t></r>'
                             f'<r><t xml:space="preserve">{escape(v[1:])}</t></r></is></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        out.append(f'<row r="{n}">{"".join(cells)}</row>')
    return f'<?xml version="1.0"?><worksheet {NS}><sheetData>{"".join(out)}</sheetData></worksheet>'


def workbook(rows, shared=(), extra_sheet_rows=None, names=("S0", "S1"), formats=(), since_1904=False) -> bytes:
    """One or two sheets; cell style i + 1 has the i-th of ``formats`` (a built-in number or a format code)."""
    shared = list(shared)
    sheets = [rows] + ([extra_sheet_rows] if extra_sheet_rows is not None else [])
    book = "".join(f'<sheet name="{names[i]}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i in range(len(sheets)))
    rels = "".join(f'<Relationship Id="rId{i + 1}" Type="http://schemas.openxmlformats.org/officeDocument/'
                   f'2006/relationships/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                   for i in range(len(sheets)))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        z.writestr("xl/workbook.xml", f'<?xml version="1.0"?><workbook {NS} xmlns:r="http://schemas.openxmlformats.org/'
                                      f'officeDocument/2006/relationships"><workbookPr date1904="{int(since_1904)}"/>'
                                      f'<sheets>{book}</sheets></workbook>')
        if formats:
            codes = "".join(f'<numFmt numFmtId="{200 + i}" formatCode="{escape(f, {chr(34): "&quot;"})}"/>'
                            for i, f in enumerate(formats) if isinstance(f, str))
            styles = "".join(f'<xf numFmtId="{200 + i if isinstance(f, str) else f}"/>' for i, f in enumerate(formats))
            z.writestr("xl/styles.xml", f'<?xml version="1.0"?><styleSheet {NS}><numFmts>{codes}</numFmts>'
                                        f'<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>'
                                        f'<cellXfs><xf numFmtId="0"/>{styles}</cellXfs></styleSheet>')
        z.writestr("xl/_rels/workbook.xml.rels", '<?xml version="1.0"?><Relationships xmlns="http://schemas.'
                                                 f'openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst {NS}>'
                   + "".join(f"<si><t>{escape(s)}</t></si>" for s in shared) + "</sst>")
        for i, r in enumerate(sheets):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", _sheet(r, shared))
    return buf.getvalue()
