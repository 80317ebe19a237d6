"""Builders for small test workbooks and SDMX messages. All content is synthetic."""

from collections.abc import Mapping, Sequence
from datetime import date
from io import BytesIO
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
# Cell styles by index: general, built-in date, custom date, number with a quoted literal, time of day.
_STYLES = (
    r'<numFmts><numFmt numFmtId="164" formatCode="[$-419]mmmm\ yyyy"/>'
    '<numFmt numFmtId="165" formatCode="0.0 &quot;days&quot;;[Red]0"/><numFmt numFmtId="166" formatCode="h:mm"/>'
    "</numFmts><cellXfs>"
    + "".join(f'<xf numFmtId="{fmt_id}"/>' for fmt_id in (0, 14, 164, 165, 166))
    + "</cellXfs>"
)


class RawCell(str):
    """Raw cell XML, written verbatim after `<c r="..."`."""


def build_workbook(
    sheets: Mapping[str, Mapping[int, Sequence] | str], from_1904: bool = False
) -> bytes:
    """Build an xlsx file. Each sheet is either a mapping of row number to cell values, or raw row XML."""
    shared_strings: list[str] = []
    parts = {}
    relationships = [
        ("styles", "styles.xml"),
        ("sharedStrings", "/xl/sharedStrings.xml"),
    ]
    sheets_xml = ""
    for index, (name, rows) in enumerate(sheets.items()):
        target = f"worksheets/sheet{len(sheets) - index}.xml"
        data = (
            rows
            if isinstance(rows, str)
            else "".join(_build_row_xml(*row, shared_strings) for row in rows.items())
        )
        parts[f"xl/{target}"] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{data}</sheetData></worksheet>"
        )
        sheets_xml += f'<sheet name={quoteattr(name)} sheetId="{index + 1}" r:id="rId{len(relationships)}"/>'
        relationships.append(("worksheet", target))
    relationships_xml = "".join(
        f'<Relationship Id="rId{index}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    )
    shared_strings_xml = "".join(
        f'<si><t xml:space="preserve">{escape(text)}</t></si>'
        for text in shared_strings
    )
    properties = f'<workbookPr date1904="{int(from_1904)}"/>'
    body = f"{properties}<sheets>{sheets_xml}</sheets>"
    parts["xl/workbook.xml"] = (
        f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}">{body}</workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{relationships_xml}</Relationships>"
    )
    parts["xl/styles.xml"] = f"<styleSheet {_MAIN_XMLNS}>{_STYLES}</styleSheet>"
    parts["xl/sharedStrings.xml"] = f"<sst {_MAIN_XMLNS}>{shared_strings_xml}</sst>"
    content = BytesIO()
    with ZipFile(content, "w", ZIP_DEFLATED) as archive:
        for path, text in parts.items():
            archive.writestr(path, text)
    return content.getvalue()


def _build_row_xml(row_no: int, values: Sequence, shared_strings: list[str]) -> str:
    cells = (
        f'<c r="{chr(ord("A") + index)}{row_no}"{_cell(value, shared_strings)}'
        for index, value in enumerate(values)
        if value is not None
    )
    return f'<row r="{row_no}">{"".join(cells)}</row>'


def _cell(value, shared_strings: list[str]) -> str:
    if isinstance(value, RawCell):
        return value
    if isinstance(value, str):
        shared_strings.append(value)
        return f' t="s"><v>{len(shared_strings) - 1}</v></c>'
    if isinstance(value, bool):
        return f' t="b"><v>{int(value)}</v></c>'
    if isinstance(value, date):
        return f' s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
    return f"><v>{value}</v></c>"


def element(name: str, content: str | None = "", **attributes: str | None) -> str:
    """Build an XML element, omitting null attributes. Return an empty string if `content` is None."""
    attrs_xml = "".join(
        f" {key}={quoteattr(value)}"
        for key, value in attributes.items()
        if value is not None
    )
    if content is None:
        return ""
    return (
        f"<{name}{attrs_xml}>{content}</{name}>" if content else f"<{name}{attrs_xml}/>"
    )


def series_element(
    key: Sequence | None, attrs: Sequence | None, obs: Sequence | None, prefix: str = ""
) -> str:
    def build_values(pairs: Sequence | None) -> str | None:
        entries = (
            element(f"{prefix}Value", concept=concept, value=text)
            for concept, text in _normalize_pairs(pairs)
        )
        return None if pairs is None else "".join(entries)

    observations = "".join(
        element(
            f"{prefix}Obs",
            element(f"{prefix}Time", year) + element(f"{prefix}ObsValue", value=text),
        )
        for year, text in _normalize_pairs(obs)
    )
    metadata = element(f"{prefix}SeriesKey", build_values(key)) + element(
        f"{prefix}Attributes", build_values(attrs)
    )
    return element(f"{prefix}Series", metadata + observations)


def code_list_element(
    concept: str | None, codes: Sequence | None, prefix: str = ""
) -> str:
    codes_xml = ""
    for code, parent, descriptions in filter(None, codes or []):
        descriptions_xml = "".join(
            element(f"{prefix}Description", escape(text or ""))
            for text in descriptions or []
        )
        codes_xml += element(
            f"{prefix}Code", descriptions_xml, value=code, parentCode=parent
        )
    return element(f"{prefix}CodeList", codes_xml, id=concept)


def build_sdmx_message(code_lists: str = "", series: str = "", prefix: str = "") -> str:
    namespace = {f"xmlns:{prefix[:-1]}" if prefix else "xmlns": "urn:example:message"}
    sections = (
        element(f"{prefix}CodeLists", code_lists)
        + "\n"
        + element(f"{prefix}DataSet", series)
    )
    return element(f"{prefix}GenericData", sections, **namespace)


def _normalize_pairs(entries: Sequence | None) -> list[tuple]:
    return [entry or (None, None) for entry in entries or []]
