"""Tests for the HTML parsers on synthetic, deliberately malformed markup."""

from __future__ import annotations

import html

from hypothesis import given
from hypothesis import strategies as st

from courtmart.pages.markup import ElementParser, TableParser
from tests.brute_force import documents


def parse_single_table(markup: str) -> dict:
    (table,) = TableParser()(markup)
    return table


def extract_texts(markup: str, *selectors: str) -> list:
    return [element["text"] for element in ElementParser(with_text=selectors)(markup)]


def test_spans_are_expanded_and_short_rows_are_padded():
    table = parse_single_table(
        "<table><tr><td rowspan=2 COLSPAN='2'>a<td>b<tr><td>c<tr><tr><td rowspan=9 colspan=x>d</table>"
    )
    assert table["rows"] == [
        ["a", "a", "b"],
        ["a", "a", "c"],
        [None, None, None],
        ["d", None, None],
    ]
    assert table["headers"] == ["Unnamed: 0", "Unnamed: 1", "Unnamed: 2"]


def test_headers_become_unique_and_keep_their_groups():
    table = parse_single_table(
        "<table><thead><tr><th><th colspan=4>G<tr><th><th>FG<th>FG<th>FG.1<th>FG<tbody><tr><td>1</table>"
    )
    assert table["header_groups"] == [None, "G", "G", "G", "G"]
    assert table["labels"] == [None, "FG", "FG", "FG.1", "FG"]
    assert table["headers"] == ["Unnamed: 0", "FG", "FG.1", "FG.1.1", "FG.2"]
    assert table["rows"] == [["1", None, None, None, None]]


def test_cell_text_strips_markup_decodes_entities_and_normalizes_whitespace():
    cells = "<td> <b>A</b>&nbsp;&amp;\n B<!-- note --></td> stray <td title='<td>x>'>1 < 2</td><td>&#160;</td>"
    assert parse_single_table(f"<table><caption>no cell</caption><tr>{cells}</table>")[
        "rows"
    ] == [["A & B", "1 < 2", None]]


def test_parses_tables_in_comments_but_not_in_scripts():
    markup = "<SCRIPT>'<table id=a></table>'</script><!-- <table id=b><tr><td>1</table> --><TABLE ID='c'>"
    assert [
        (table["table_no"], table["table_id"]) for table in TableParser()(markup)
    ] == [(1, "b"), (2, "c")]


def test_nested_table_is_parsed_separately_and_included_in_parent_cell_text():
    outer, inner = TableParser()(
        "<table><tr><td>x <table><tr><td>y</table><td>z<tr><td>w</table>"
    )
    assert (outer["rows"], inner["rows"]) == ([["x y", "z"], ["w", None]], [["y"]])


def test_parses_only_the_first_table_per_requested_id():
    markup = "".join(
        f"<table id={table_id}><tr><td>{i}</table>"
        for i, table_id in enumerate(["a", "ab", "b", "a"])
    )
    assert [table["rows"] for table in TableParser("a|b")(markup)] == [[["0"]], [["2"]]]
    assert [table["table_no"] for table in TableParser(first=2)(markup)] == [1, 2]


def test_attributes_are_decoded_regardless_of_quoting():
    (link,) = ElementParser("a[href]")(
        """<a name=x></a><A TIP='a&lt;br>"b"' HREF=/p?x=1&copy=2&amp;y style>"""
    )
    assert (link["href"], link["tip"], link["style"]) == (
        "/p?x=1&copy=2&y",
        'a<br>"b"',
        "",
    )


def test_elements_record_their_node_range_and_parent():
    outer, inner, sibling = ElementParser("div")(
        "<div><p>text<img><div><br></div></div></span><div/>"
    )
    assert inner["parent_no"] == outer["node_no"]
    assert (
        inner["node_no"]
        < outer["last_node_no"]
        < sibling["node_no"]
        == sibling["last_node_no"]
    )


def test_omitted_end_tags_are_implied():
    assert extract_texts(
        "<table><tr><td><a href=1>one<td><a href=2>two<a href=3>three</table>four", "a"
    ) == ["one", "two", "three"]
    assert extract_texts("<ul><li>one<li>two</ul>", "li") == ["one", "two"]


def test_parsing_can_stop_after_the_first_heading():
    elements = ElementParser("h1", with_text=["span"], until="h1")(
        "<h1><span>A</span></h1><h1><span>B</span></h1>"
    )
    assert [element["text"] for element in elements] == [None, "A"]


@given(
    st.lists(
        st.lists(st.text("ab<>&\"' é", max_size=6), min_size=2, max_size=2), max_size=4
    ),
    st.sampled_from(["td", "TH"]),
    st.booleans(),
)
def test_cell_text_round_trips(rows, tag, has_end_tag):
    cell_template = f"<{tag} class='r'>{{}}" + (f"</{tag}>" if has_end_tag else "")
    body = "".join(
        "<tr>" + "".join(cell_template.format(html.escape(text)) for text in row)
        for row in rows
    )
    assert parse_single_table(f"<table>{body}</table>")["rows"] == [
        [" ".join(t.split()) or None for t in row] for row in rows
    ]


FRAGMENTS = [
    *"<>\"'=/ x",
    "<table>",
    "</table>",
    "<tr>",
    "<td",
    " colspan=3",
    " rowspan=2",
    "<thead>",
    "<!--",
    "-->",
]


@given(
    st.lists(
        st.sampled_from(
            [*FRAGMENTS, "<div>", "</div>", "</>", "<script>", "&#x110000;"]
        ),
        max_size=30,
    )
)
def test_arbitrary_markup_yields_rectangular_tables(fragments):
    markup = "".join(fragments)
    for table in TableParser()(markup):
        assert all(len(row) == len(set(table["headers"])) for row in table["rows"])
    assert all(
        div["node_no"] <= div["last_node_no"]
        for div in ElementParser(with_text=["div"])(markup)
    )


def test_large_spans_are_expanded_and_oversized_colspan_yields_null_rows():
    assert parse_single_table("<table><tr><td colspan=1500>a<td>b")["rows"] == [
        ["a"] * 1500 + ["b"]
    ]
    assert parse_single_table(f"<table><tr><td rowspan={'9' * 5000}>a<tr>")["rows"] == [
        ["a"],
        ["a"],
    ]
    assert parse_single_table(f"<table><tr><td colspan={'9' * 5000}>a")["rows"] is None


def test_table_in_comment_is_parsed_without_affecting_the_enclosing_cell():
    outer, inner = TableParser()(
        "<table><tr><td>a<!-- y <b>x</b><td>z <table><tr><td>in</table> -->b<td>c</table>"
    )
    assert (outer["rows"], inner["rows"]) == ([["ab", "c"]], [["in"]])


def test_suffixed_header_gets_another_suffix_on_collision():
    assert parse_single_table("<table><thead><th>FG.1<th>FG<th>FG</thead>")[
        "headers"
    ] == ["FG.1", "FG", "FG.1.1"]


CELL_CONTENT = ["a", " ", "&amp;", "&nbsp;", "<b>x</b>", "<br>"]
CELL_CONTENT += ["<!-- y -->", "<!-- y <i>z</i> -->", "<script><td></script>"]
CELLS = st.tuples(
    st.sampled_from(["<td>", "<TH>", "<td colspan=2>", "<td title='>'>"]),
    st.lists(st.sampled_from(CELL_CONTENT), max_size=3).map("".join),
).map("".join)
ROWS = st.lists(
    st.lists(CELLS, max_size=3).map(lambda cells: "<tr>" + "".join(cells)), max_size=3
).map("".join)


@given(ROWS, ROWS)
def test_table_parser_matches_standard_parser_on_generated_tables(head, body):
    markup = f"<table><thead>{head}</thead><tbody>{body}</table>"
    expected = documents.Table(next(documents.parse(markup).descendants("table")))
    table = parse_single_table(markup)
    assert (table["header_groups"], table["headers"]) == (
        expected.groups,
        expected.headers,
    )
    assert table["rows"] == expected.rows
