"""Cell reader for .xlsx workbooks, used inside Spark tasks.

A workbook is a zip archive of XML parts.  This module reads the sheet list,
the shared strings, the date styles and the cells of each sheet with
streaming XML parsing, so memory stays proportional to one row plus the
shared-string table.  It yields plain Python values; typing, unioning and
storage are Spark's work (see `salesmart.sources.workbook`).

Cell kinds: 'i' integer number, 'n' other number, 's' text, 'b' boolean,
'd' date-styled number (rendered as an ISO timestamp).  Absent cells and
error cells are simply not yielded, so they arrive as NULL.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree.ElementTree import iterparse

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Built-in number formats that display a date or time (ECMA-376 part 1, 18.8.30).
BUILTIN_DATE_FORMATS = frozenset({14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47})

_QUOTED = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')
_DATE_TOKENS = re.compile(r"[dmyhs]", re.IGNORECASE)
_COLUMN = re.compile(r"([A-Z]+)")


def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


def column_index(ref: str) -> int:
    """0-based column of a cell reference such as 'C7'."""
    letters = _COLUMN.match(ref).group(1)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def serial_to_timestamp(serial: float, date1904: bool) -> str:
    """Spreadsheet date serial to 'YYYY-MM-DD HH:MM:SS'.

    The 1900 system counts 1900-02-29, which never existed, so serials from
    61 on are one day ahead of a plain day count from 1899-12-31.
    """
    if date1904:
        base = dt.datetime(1904, 1, 1)
    elif serial >= 61:
        base = dt.datetime(1899, 12, 30)
    else:
        base = dt.datetime(1899, 12, 31)
    moment = base + dt.timedelta(days=serial)
    moment = moment.replace(microsecond=0) + dt.timedelta(seconds=round(moment.microsecond / 1e6))
    return moment.strftime("%Y-%m-%d %H:%M:%S")


class Workbook:
    """Lazy view of one workbook's parts."""

    def __init__(self, content: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        self._strings: list[str] | None = None
        self._date_styles: frozenset[int] | None = None
        self.date1904 = False
        self.sheets = self._read_sheet_list()

    def _read_sheet_list(self) -> list[tuple[str, str]]:
        """(sheet name, part path) in workbook order."""
        targets = {}
        rels_path = "xl/_rels/workbook.xml.rels"
        if rels_path in self.zip.namelist():
            for _, el in iterparse(self.zip.open(rels_path)):
                if el.tag == f"{{{PKG_REL_NS}}}Relationship":
                    target = el.get("Target", "")
                    path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                        posixpath.join("xl", target)
                    )
                    targets[el.get("Id")] = path
        sheets = []
        for _, el in iterparse(self.zip.open("xl/workbook.xml")):
            if el.tag == _q("workbookPr"):
                self.date1904 = el.get("date1904", "0") in ("1", "true")
            elif el.tag == _q("sheet"):
                rid = el.get(f"{{{REL_NS}}}id")
                sheets.append((el.get("name"), targets.get(rid, "")))
        return sheets

    @property
    def strings(self) -> list[str]:
        if self._strings is None:
            self._strings = []
            if "xl/sharedStrings.xml" in self.zip.namelist():
                for _, el in iterparse(self.zip.open("xl/sharedStrings.xml")):
                    if el.tag == _q("si"):
                        parts = [t.text or "" for t in el.iter(_q("t"))
                                 if not _inside_phonetic(el, t)]
                        self._strings.append("".join(parts))
                        el.clear()
        return self._strings

    @property
    def date_styles(self) -> frozenset[int]:
        """Indexes of cell formats that display dates."""
        if self._date_styles is None:
            custom, formats = {}, []
            if "xl/styles.xml" in self.zip.namelist():
                in_xfs = False
                for event, el in iterparse(self.zip.open("xl/styles.xml"), events=("start", "end")):
                    if event == "start" and el.tag == _q("cellXfs"):
                        in_xfs = True
                    elif event == "end" and el.tag == _q("cellXfs"):
                        in_xfs = False
                    elif event == "end" and el.tag == _q("numFmt"):
                        custom[int(el.get("numFmtId"))] = el.get("formatCode", "")
                    elif event == "end" and el.tag == _q("xf") and in_xfs:
                        formats.append(int(el.get("numFmtId", "0")))
            self._date_styles = frozenset(
                i for i, fmt in enumerate(formats)
                if fmt in BUILTIN_DATE_FORMATS or (fmt in custom and _is_date_code(custom[fmt]))
            )
        return self._date_styles

    def rows(self, part: str) -> Iterator[tuple[int, dict[int, tuple[str, str]]]]:
        """(1-based row number, {column: (kind, value)}) for each non-empty row."""
        if part not in self.zip.namelist():
            return
        last_row = 0
        for _, el in iterparse(self.zip.open(part)):
            if el.tag != _q("row"):
                continue
            number = int(el.get("r", last_row + 1))
            last_row = number
            cells: dict[int, tuple[str, str]] = {}
            position = -1
            for c in el.iter(_q("c")):
                ref = c.get("r")
                position = column_index(ref) if ref else position + 1
                value = self._cell(c)
                if value is not None:
                    cells[position] = value
            el.clear()
            yield number, cells

    def _cell(self, c) -> tuple[str, str] | None:
        kind = c.get("t", "n")
        if kind == "inlineStr":
            node = c.find(_q("is"))
            if node is None:
                return None
            return "s", "".join(t.text or "" for t in node.iter(_q("t")))
        v = c.find(_q("v"))
        if v is None or v.text is None:
            return None
        text = v.text
        if kind == "s":
            return "s", self.strings[int(text)]
        if kind in ("str", "inlineStr"):
            return "s", text
        if kind == "b":
            return "b", "true" if text.strip() in ("1", "true") else "false"
        if kind == "e":
            return None
        if c.get("s") is not None and int(c.get("s")) in self.date_styles:
            return "d", serial_to_timestamp(float(text), self.date1904)
        return ("i" if _is_integral(text) else "n"), text


def _inside_phonetic(si, t) -> bool:
    for rph in si.iter(_q("rPh")):
        if any(x is t for x in rph.iter(_q("t"))):
            return True
    return False


def _is_date_code(code: str) -> bool:
    return bool(_DATE_TOKENS.search(_QUOTED.sub("", code)))


def _is_integral(text: str) -> bool:
    """A number written without a fraction or exponent, such as '42'."""
    return re.fullmatch(r"[+-]?\d+", text) is not None
