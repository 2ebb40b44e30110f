"""HTML parsers that track tag nesting in malformed markup, the only step Spark expressions cannot handle.

Both parsers convert a page to plain arrays, leaving filtering, casting and joining to Spark. Markup inside HTML
comments is parsed because statistics sites embed tables there, but a comment adds no text to its enclosing cell.
Script and style content is always ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import count

_TOKEN = re.compile(
    r"""(?:
          ((?:<t[dh](?:\s(?!...span)[\w-]++=(?:"[^"<>]*+"|'[^'<>]*+'))*+>    # a run of cells with neither spans nor
              [^<]*+(?:</t[dh]>)?(?=<t[dhr][\s>]|</tr>))++)                 # inner tags, which most of a page is
        | <(/?(?!(?:script|style)[\s/>])[a-z][^\s/>]*+)                     # any other tag
          ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?                   # attributes, whose quotes may hold brackets
        | <!--(.*?)(?:-->|\Z)
        | <(script|style).*?(?:</\5\s*>|\Z)
        | <[!?/][^>]*+>?
        )((?:[^<]++|<(?![a-z!?/]))*+)                                       # text up to the next tag
    """,
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_PLAIN_CELLS = "plain cells"
_PLAIN_CELL_TEXT = re.compile("<[tT][^>]*+>([^<]*+)")
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Named entities in attributes require a semicolon; otherwise `&copy` in `?a=1&copy=2` would decode to a copyright sign.
_ATTRIBUTE_ENTITY = re.compile(r"&(?:#\w+;?|\w+;)")

_SECTIONS = {"thead", "tbody", "tfoot", "caption", "/thead", "/tbody", "/tfoot"}
_TABLE_PARTS = {*_SECTIONS, _PLAIN_CELLS, "tr", "td", "th", "/tr", "/td", "/th"}
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(("div", "h1", "h2", "p", "table", "ul"), {"p"}),
    **dict.fromkeys(("td", "th", _PLAIN_CELLS), {"a", "td", "th"}),
    "tr": {"a", "td", "th", "tr"},
    "li": {"a", "p", "li"},
    "a": {"a"},
}
_COMMENT = "a comment"
# A table whose spans expand past this many cells cannot fit in a Spark row. It is marked unreadable, never truncated.
_MAX_POSITIONS = 1 << 26


def _tokenize(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield each tag's lower-case name (`/x` for an end tag), its raw attributes and the text that follows it.

    A comment or a sequence of plain cells is emitted as one token, with its markup in place of the attributes.
    """
    for token in _TOKEN.finditer(html):
        cells, tag, attributes, comment, _, text = token.groups("")
        if comment:
            yield _COMMENT, comment.replace("<!--", ""), text
        else:
            yield (
                (_PLAIN_CELLS, cells, text)
                if cells
                else (tag.lower(), attributes, text)
            )


def _tokenize_expanding_comments(html: str) -> Iterator[tuple[str, str, str]]:
    for tag, markup, text in _tokenize(html):
        if tag == _COMMENT:
            yield from _tokenize(markup)
            tag = ""
        yield tag, markup, text


def _parse_attributes(raw: str) -> dict[str, str]:
    attributes = {
        name.lower(): double or single or unquoted
        for name, double, single, unquoted in _ATTRIBUTE.findall(raw)[::-1]
    }
    if "&" not in raw:
        return attributes
    return {
        name: _ATTRIBUTE_ENTITY.sub(lambda entity: unescape(entity[0]), value)
        for name, value in attributes.items()
    }


def _normalize_text(raw: str) -> str | None:
    return " ".join(unescape(raw).split()) or None


def _parse_span(attributes: dict[str, str], name: str) -> float:
    """Parse a rowspan or colspan. A float accepts any number of digits and is exact within the table size limit."""
    digits = re.match(r"\s*0*([1-9][0-9]*)", attributes.get(name, ""))
    return float(digits[1]) if digits else 1


def _deduplicate_headers(labels: list[str | None]) -> list[str]:
    headers: dict[str, None] = {}
    duplicate_counts: dict[str, int] = {}
    for position, label in enumerate(labels):
        name = label or f"Unnamed: {position}"
        duplicate_counts[name] = duplicate_counts.get(name, -1) + 1
        header = f"{name}.{duplicate_counts[name]}" if duplicate_counts[name] else name
        while header in headers:
            header += ".1"
        headers[header] = None
    return list(headers)


class _TableBuilder:
    """Accumulates one table's rows as raw cell text from a token stream."""

    def __init__(self, number: int, table_id: str | None) -> None:
        self.number = number
        self.table_id = table_id
        self.rows: list[tuple[bool, list[str]]] = []
        self.spans: dict[int, dict[int, dict[str, str]]] = (
            {}
        )  # row -> cell -> attributes
        self.row: list[str] | None = None
        self.in_cell = self.in_head = False

    def see(self, tag: str, attributes: str) -> None:
        if tag not in _TABLE_PARTS:
            return
        if tag == "tr" or (self.row is None and tag in (_PLAIN_CELLS, "td", "th")):
            self.row = []
            self.rows.append((self.in_head, self.row))
        self.in_cell = tag in ("td", "th")
        if tag == _PLAIN_CELLS:
            self.row += _PLAIN_CELL_TEXT.findall(attributes)
        elif self.in_cell:
            if "span" in attributes.lower():
                self.spans.setdefault(len(self.rows) - 1, {})[len(self.row)] = (
                    _parse_attributes(attributes)
                )
            self.row.append("")
        elif tag == "/tr":
            self.row = None
        elif tag in _SECTIONS:
            self.row, self.in_head = None, tag == "thead"

    def _grid(self) -> list[list[str | None]]:
        grid = [
            [raw if raw.isalnum() else _normalize_text(raw) for raw in cells]
            for _, cells in self.rows
        ]
        expanded_rows: dict[int, dict[int, str | None]] = {
            row: {} for row in self.spans
        }
        for row, texts in enumerate(grid):
            if row not in expanded_rows:
                continue
            row_cells, column = expanded_rows[row], 0
            for cell, text in enumerate(texts):
                while column in row_cells:
                    column += 1
                row_cells[column] = text
                if attributes := self.spans.get(row, {}).get(cell):
                    end_column = column + _parse_span(attributes, "colspan")
                    if end_column * len(grid) > _MAX_POSITIONS:
                        raise OverflowError
                    spanned_cells = dict.fromkeys(range(column, int(end_column)), text)
                    for spanned_row in range(
                        row,
                        int(min(row + _parse_span(attributes, "rowspan"), len(grid))),
                    ):
                        expanded_rows.setdefault(spanned_row, {}).update(spanned_cells)
            grid[row] = [
                row_cells.get(position) for position in range(max(row_cells) + 1)
            ]
        width = max(map(len, grid), default=0)
        return [texts + [None] * (width - len(texts)) for texts in grid]

    def finished(self) -> dict:
        try:
            grid = self._grid()
        except OverflowError:
            return {
                "table_no": self.number,
                "table_id": self.table_id,
                "labels": [],
                "headers": [],
                "rows": None,
            }
        header_rows = [cells for cells, (in_head, _) in zip(grid, self.rows) if in_head]
        body_rows = [
            cells for cells, (in_head, _) in zip(grid, self.rows) if not in_head
        ]
        labels = (
            header_rows[-1] if header_rows else [None] * len(grid[0] if grid else ())
        )
        return {
            "table_no": self.number,
            "table_id": self.table_id,
            "header_groups": header_rows[0] if len(header_rows) > 1 else None,
            "labels": labels,
            "headers": _deduplicate_headers(labels),
            "rows": body_rows,
        }


class TableParser:
    """Parses a page's tables into rectangular grids of cell text, repeating values across rowspans and colspans.

    `labels` holds the last header row; `headers` holds the same labels made unique and non-blank. If the `ids` regex
    is set, only the first table with each matching id is parsed. `first` limits the number of tables. `rows` is null
    if expanding a table's spans would exceed the size limit.
    """

    data_type = (
        "array<struct<table_no: int, table_id: string, header_groups: array<string>, labels: array<string>, "
        "headers: array<string>, rows: array<array<string>>>>"
    )

    def __init__(self, ids: str | None = None, first: int | None = None) -> None:
        self._ids = re.compile(ids) if ids else None
        self._first = first

    def __call__(self, html: str) -> list[dict]:
        selected_tables: list[_TableBuilder] = []
        self._read(html, selected_tables, count(1))
        return [table.finished() for table in selected_tables]

    def _read(
        self, html: str, selected_tables: list[_TableBuilder], numbers: Iterator[int]
    ) -> None:
        table_stack: list[_TableBuilder | None] = []
        for tag, attributes, text in _tokenize(html):
            if tag == _COMMENT:
                self._read(attributes, selected_tables, numbers)
            elif tag == "table":
                # Tables can only nest inside a cell. Outside one, the previous table must be missing its end tag.
                if table_stack and table_stack[-1] and not table_stack[-1].in_cell:
                    table_stack.pop()
                table = _TableBuilder(
                    next(numbers), _parse_attributes(attributes).get("id")
                )
                table_stack.append(
                    table if self._wants(table.table_id, selected_tables) else None
                )
                if table_stack[-1]:
                    selected_tables.append(table)
            elif not table_stack:
                continue
            elif tag == "/table":
                table_stack.pop()
            elif table_stack[-1]:
                table_stack[-1].see(tag, attributes)
            if len(selected_tables) == self._first and not any(table_stack):
                return
            if text:
                for table in table_stack:
                    if table and table.in_cell:
                        table.row[-1] += text

    def _wants(
        self, table_id: str | None, selected_tables: list[_TableBuilder]
    ) -> bool:
        if len(selected_tables) == self._first:
            return False
        if self._ids is None:
            return True
        return bool(self._ids.fullmatch(table_id or "")) and all(
            table.table_id != table_id for table in selected_tables
        )


class ElementParser:
    """Extracts elements matching the selectors, in document order. `div[style][tip]` matches divs with both attributes.

    Start tags are numbered as `node_no`, and an element's descendants extend through its `last_node_no`. Text is only
    captured for elements matching `with_text`. Parsing stops once the first `until` element has closed.
    """

    data_type = (
        "array<struct<node_no: int, last_node_no: int, parent_no: int, tag: string, id: string, class: string, "
        "href: string, style: string, tip: string, text: string>>"
    )

    def __init__(
        self,
        *without_text: str,
        with_text: Iterable[str] = (),
        until: str | None = None,
    ) -> None:
        self._wanted: dict[str, list[tuple[set[str], bool]]] = {}
        for selectors, has_text in ((with_text, True), (without_text, False)):
            for selector in selectors:
                tag, *required_attributes = re.findall(r"\w+", selector)
                self._wanted.setdefault(tag, []).append(
                    (set(required_attributes), has_text)
                )
        self._until = until

    def __call__(self, html: str) -> list[dict]:
        elements: list[dict] = []
        texts: list[str] = []
        tag_stack: list[str] = [""]
        element_stack: list[tuple[int, dict | None, int]] = [(0, None, 0)]
        node_no = 0

        def close_innermost() -> str:
            _, element, text_start = element_stack.pop()
            if element:
                element["last_node_no"] = node_no
                element["text"] = (
                    _normalize_text("".join(texts[text_start:]))
                    if element["has_text"]
                    else None
                )
            return tag_stack.pop()

        for tag, attributes, text in _tokenize_expanding_comments(html):
            while tag_stack[-1] in _IMPLIED_END_TAGS.get(tag, ()):
                close_innermost()
            if tag == _PLAIN_CELLS:
                texts += _PLAIN_CELL_TEXT.findall(attributes)
            elif tag.startswith("/"):
                if tag[1:] in tag_stack:
                    while close_innermost() != tag[1:]:
                        pass
                    if tag[1:] == self._until and self._until not in tag_stack:
                        break
            elif tag:
                node_no += 1
                element = self._chosen(tag, attributes) if tag in self._wanted else None
                if element:
                    elements.append(element)
                    element.update(node_no=node_no, parent_no=element_stack[-1][0])
                tag_stack.append(tag)
                element_stack.append((node_no, element, len(texts)))
                if (
                    tag in _VOID_TAGS
                    or attributes == "/"
                    or attributes.endswith((" /", '"/', "'/"))
                ):
                    close_innermost()
            texts.append(text)
        while tag_stack:
            close_innermost()
        return elements

    def _chosen(self, tag: str, raw: str) -> dict | None:
        attributes = _parse_attributes(raw)
        for required_attributes, has_text in self._wanted[tag]:
            if attributes.keys() >= required_attributes:
                return {**attributes, "tag": tag, "has_text": has_text}
        return None
