"""Build small xlsx files for round-trip tests of the workbook reader."""

import io
import zipfile
from datetime import date
from xml.sax.saxutils import escape

_SHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_SHEETS_XML = '<sheets><sheet r:id="data"/><sheet r:id="notes"/></sheets>'


def workbook(rows, shared_strings=True):
    """Return xlsx bytes whose first sheet, stored as sheet2.xml, has ``rows`` starting at row 1.

    A cell or row given as None is omitted. A bytes value is inserted as the cell's raw XML.
    """
    string_table = []

    def build_cell_xml(address, value):
        if isinstance(value, bytes):
            return f'<c r="{address}" {value.decode()}</c>'
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
        if isinstance(value, date):
            return (
                f'<c r="{address}" s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
            )
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        if not shared_strings:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        string_table.append(f"<si><t>{escape(value)}</t></si>")
        return f'<c r="{address}" t="s"><v>{len(string_table) - 1}</v></c>'

    def build_row_xml(row_num, values):
        cells = (
            (chr(ord("A") + col_index), v)
            for col_index, v in enumerate(values)
            if v is not None
        )
        return f'<row r="{row_num}">{"".join(build_cell_xml(f"{c}{row_num}", v) for c, v in cells)}</row>'

    rows_xml = "".join(
        build_row_xml(row_num, values)
        for row_num, values in enumerate(rows, start=1)
        if values
    )
    parts = {
        "_rels/.rels": _build_relationships_xml(officeDocument="xl/workbook.xml"),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            notes="worksheets/sheet1.xml",
            data="/xl/worksheets/sheet2.xml",
            sharedStrings="sharedStrings.xml",
            styles="styles.xml",
        ),
        "xl/workbook.xml": _build_part_xml("workbook", _SHEETS_XML),
        "xl/worksheets/sheet1.xml": _build_part_xml(
            "worksheet", f"<sheetData>{build_row_xml(1, [0])}</sheetData>"
        ),
        "xl/worksheets/sheet2.xml": _build_part_xml(
            "worksheet", f"<sheetData>{rows_xml}</sheetData>"
        ),
        "xl/sharedStrings.xml": _build_part_xml("sst", "".join(string_table)),
        "xl/styles.xml": _build_part_xml(
            "styleSheet", '<cellXfs><xf/><xf numFmtId="14"/></cellXfs>'
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def _build_part_xml(root_tag, inner_xml):
    return f'<{root_tag} xmlns="{_SHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{inner_xml}</{root_tag}>'


def _build_relationships_xml(**targets):
    relationships = (
        f'<Relationship Id="{name}" Type="{_RELATIONSHIPS_NS}/{name}" Target="{target}"/>'
        for name, target in targets.items()
    )
    return f"<Relationships>{''.join(relationships)}</Relationships>"
