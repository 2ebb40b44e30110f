"""Parse pages into element trees with the standard library's HTML parser."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_TAGS = {"br", "img", "meta", "hr", "input", "link"}
CELL_CLOSING_TAGS = {"td", "th", "tr", "thead", "tbody", "tfoot"}


@dataclass(eq=False)
class Node:
    tag: str
    attributes: dict
    parent: Node | None
    children: list = field(default_factory=list)
    commented: bool = False

    def descendants(self, *tags):
        for child in self.children:
            if isinstance(child, Node):
                if not tags or child.tag in tags:
                    yield child
                yield from child.descendants(*tags)

    def ancestors(self):
        return [self.parent, *self.parent.ancestors()] if self.parent else []

    def is_a(self, tag, css_class=None):
        return self.tag == tag and (
            css_class is None or css_class in self.attributes.get("class", "").split()
        )

    def raw_text(self):
        visible = (
            child for child in self.children if not getattr(child, "commented", False)
        )
        return "".join(
            child.raw_text() if isinstance(child, Node) else child for child in visible
        )

    @property
    def text(self):
        return " ".join(self.raw_text().split()) or None


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.open = Node("", {}, None)

    def handle_starttag(self, tag, attrs):
        if tag in CELL_CLOSING_TAGS and self.open.tag in ("td", "th"):
            self.open = self.open.parent
        if tag in CELL_CLOSING_TAGS - {"td", "th"} and self.open.tag == "tr":
            self.open = self.open.parent
        if tag in ("thead", "tbody", "tfoot") and self.open.tag in (
            "thead",
            "tbody",
            "tfoot",
        ):
            self.open = self.open.parent
        if tag in ("td", "th") and self.open.tag in (
            "table",
            "thead",
            "tbody",
            "tfoot",
        ):
            self.handle_starttag("tr", [])
        node = Node(
            tag, {name: value or "" for name, value in reversed(attrs)}, self.open
        )
        self.open.children.append(node)
        if tag not in VOID_TAGS:
            self.open = node

    def handle_endtag(self, tag):
        for node in (self.open, *self.open.ancestors()):
            if node.tag == tag:
                self.open = node.parent
                return

    def handle_data(self, data):
        if self.open.tag not in ("script", "style"):
            self.open.children.append(data)

    def handle_comment(self, data):
        for child in parse(data).children:
            if isinstance(child, Node):
                child.parent, child.commented = self.open, True
                self.open.children.append(child)


def parse(html: str) -> Node:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


class Record(dict):
    """A row's cell values keyed by header. Missing columns return None, like empty cells."""

    def __missing__(self, header):
        return None


class Table:
    def __init__(self, node: Node):
        self.id = node.attributes.get("id")
        rows = [
            row
            for row in node.descendants("tr")
            if next(a for a in row.ancestors() if a.tag == "table") is node
        ]
        cell_texts = {}
        for y, row in enumerate(rows):
            x = 0
            for cell in (
                cell for cell in row.descendants("td", "th") if cell.parent is row
            ):
                while (y, x) in cell_texts:
                    x += 1
                for row_offset in range(int(cell.attributes.get("rowspan", 1))):
                    for col_offset in range(int(cell.attributes.get("colspan", 1))):
                        cell_texts[y + row_offset, x + col_offset] = cell.text
        width = max((x + 1 for _, x in cell_texts), default=0)
        grid = [
            [cell_texts.get((y, x)) for x in range(width)] for y in range(len(rows))
        ]
        header_rows = [
            cells for cells, row in zip(grid, rows) if row.parent.tag == "thead"
        ]
        self.rows = [
            cells for cells, row in zip(grid, rows) if row.parent.tag != "thead"
        ]
        self.groups = header_rows[0] if len(header_rows) > 1 else None
        self.labels = header_rows[-1] if header_rows else [None] * width
        self.headers, name_counts = [], Counter()
        for position, label in enumerate(self.labels):
            name = label or f"Unnamed: {position}"
            self.headers.append(
                f"{name}.{name_counts[name]}" if name_counts[name] else name
            )
            while self.headers[-1] in self.headers[:-1]:
                self.headers[-1] += ".1"
            name_counts[name] += 1

    def records(self):
        """Return a `(row_no, Record)` pair for each body row, numbered from 1."""
        return [
            (row_no, Record(zip(self.headers, cells)))
            for row_no, cells in enumerate(self.rows, start=1)
        ]
