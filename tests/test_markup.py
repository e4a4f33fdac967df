"""Test the HTML expressions against a reference DOM parser on randomly generated markup."""

import random
import time

import pytest
from pyspark.sql import functions as F

from pagemill.functions import html_tables, markup, tags
from pagemill.functions.tag_walk import as_written, mark_ends
from pagemill.operators.cards import extract_cards
from pagemill.operators.records import parse_records
from tests.support import dom
from tests.support.markup import card, fetch, page, table
from tests.support.model import parse_table_grid
from tests.support.rows import assert_same_rows

TEXTS = ["a", " b\n", "&amp;lt;", "&nbsp;ñ", "1 < 2", "x > y", "'", '"']
LEAF_NODES = ["<br>", "<!-- <div class=x> -->", "<img alt='<span>' class=x>", *TEXTS]
ATTRIBUTES = [
    "",
    "",
    ' class="x"',
    " class='y x'",
    " CLASS=x",
    ' class="xx"',
    ' title="a>b" class = "x z"',
]
ATTRIBUTES += [" data-class='x'", " class=y class=x", """ title='class="x"'"""]
TABLE_SECTION_TAGS = ["", "", "", "<tbody>", "<thead>", "<tfoot>"]
MALFORMED_TAG_NAMES = ["div", "div", "span", "p", "h3", "h4", "ul", "li"]


def random_markup(rng, depth):
    def make_node():
        if depth == 0 or rng.random() < 0.4:
            return rng.choice(LEAF_NODES)
        name = rng.choice(["div", "DIV", "span", "b", "bdi"])
        return f"<{name}{rng.choice(ATTRIBUTES)}>{random_markup(rng, depth - 1)}</{name.lower()}>"

    return "".join(make_node() for _ in range(rng.choice([0, 1, 1, 2, 3])))


def faulty_markup(rng, depth):
    """Generate random markup with occasional missing, stray or mismatched end tags."""

    def make_node():
        if depth == 0 or rng.random() < 0.35:
            return rng.choice(
                [*LEAF_NODES, "<hr>", f"</{rng.choice(MALFORMED_TAG_NAMES)}>"]
            )
        content = faulty_markup(rng, depth - 1)
        if rng.random() < 0.15:
            return f"<table{rng.choice(ATTRIBUTES)}><td>{content}<tr><td>{make_node()}</table>"
        name = rng.choice(MALFORMED_TAG_NAMES)
        end_tag = rng.choices(
            [f"</{name}>", "", f"</{rng.choice(MALFORMED_TAG_NAMES)}>"], [10, 1, 1]
        )[0]
        return f"<{name}{rng.choice(ATTRIBUTES)}>{content}{end_tag}"

    return "".join(make_node() for _ in range(rng.choice([0, 1, 1, 2, 3])))


def random_table(rng):
    def make_cell():
        name = rng.choice(["td", "TD", "th"])
        span_attr = rng.choice(
            ["", "", "", " colspan=2", ' rowspan="2"', " rowspan='0'"]
        )
        content = rng.choice(
            [*TEXTS, "", "<b>n</b>\tm", "<table><tr><td>p <td>q</table>"]
        )
        return f"<{name}{span_attr}>{content}" + rng.choice(["", f"</{name}>"])

    def make_row():
        cells = "".join(make_cell() for _ in range(rng.randrange(4)))
        return (
            rng.choice(TABLE_SECTION_TAGS)
            + f"<tr>{cells}"
            + rng.choice(["", "</tr>\n"])
        )

    return rng.choice(["", "<caption>c</caption>"]) + "".join(
        make_row() for _ in range(rng.randrange(5))
    )


def prepare_fragment_variants(fragments_df):
    """Add a `ready` column with end markers, plus an unmarked row for each plain fragment."""
    wrapped_df = fragments_df.withColumn(
        "box", F.format_string("<section>%s</section>", "html")
    )
    inner_html = markup.null_unless_plain(
        "box", markup.all_inner_html("box", tags.tag("section"))
    )
    plain_df = wrapped_df.filter(F.isnotnull(inner_html)).select(
        "html", F.col("html").alias("ready")
    )
    return plain_df.union(fragments_df.select("html", mark_ends("html")))


@pytest.fixture(scope="module")
def selections(spark):
    rng = random.Random(1)
    fragments = [
        (generate(rng, 5),)
        for generate in (random_markup, faulty_markup)
        for _ in range(2000)
    ]
    fragments_df = spark.createDataFrame(fragments, "html string")
    selected_df = prepare_fragment_variants(fragments_df).select(
        "html",
        F.transform(
            markup.all_inner_html("ready", tags.has_class("x")), as_written
        ).alias("of_class"),
        as_written(markup.first_inner_html("ready", tags.tag("span"))).alias(
            "first_span"
        ),
        F.transform(markup.child_nodes("ready"), markup.sole_text).alias("child_texts"),
        markup.sole_text("ready").alias("sole_text"),
        markup.extract_text("ready").alias("text"),
        markup.labelled_values("ready", tags.tag("span")).alias("labelled"),
    )
    return [(row, dom.parse(row.html)) for row in selected_df.collect()]


def test_selects_by_class(selections):
    for row, root in selections:
        assert row.of_class == [
            e.inner_html for e in root.descendants() if "x" in e.classes
        ]


def test_selects_first_element_by_tag(selections):
    for row, root in selections:
        span = root.first(lambda element: element.tag == "span")
        assert row.first_span == (span and span.inner_html)


def test_extracts_text(selections):
    for row, root in selections:
        assert row.text == dom.text(root)
        assert row.sole_text == dom.sole_text(root)
        assert row.child_texts == [dom.sole_text(child) for child in root.children]


def test_extracts_labelled_values(selections):
    for row, root in selections:
        spans = (
            e.children
            for e in root.descendants()
            if e.tag == "span" and len(e.children) > 1
        )
        pairs = (
            list(map(dom.sole_text, s[:2])) for s in spans if not isinstance(s[0], str)
        )
        assert [pair for pair in row.labelled if pair[0]] == [
            pair for pair in pairs if pair[0]
        ]


def test_element_boundaries_match_browser_parsing(spark):
    rng = random.Random(3)
    fragments = [(faulty_markup(rng, rng.randint(2, 9)),) for _ in range(1500)]
    selected_df = prepare_fragment_variants(
        spark.createDataFrame(fragments, "html string")
    ).select(
        "html",
        F.transform(markup.all_inner_html("ready", tags.has_class("x")), as_written),
        as_written(markup.first_inner_html("ready", tags.tag("h4"))),
        F.transform(
            markup.all_inner_html("ready", tags.tag("div"), nested=False), as_written
        ),
    )
    for html, class_matches, heading, outer_divs in selected_df.collect():
        elements = list(dom.parse(html).descendants())
        assert class_matches == [
            e.inner_html for e in elements if "x" in e.classes
        ], html
        assert heading == next(
            (e.inner_html for e in elements if e.tag == "h4"), None
        ), html
        divs = (e for e in elements if e.tag == "div" and not e.enclosing("div"))
        assert outer_divs == [e.inner_html for e in divs], html


def test_deeply_nested_or_malformed_card_does_not_affect_next_card(make_table):
    signers_template = "<tr><th>Firmante<tr><td>{}GIL<tr><td>LUNA"
    valid_table = table("dp-firmantes", signers_template.format(""))
    faults = [
        {"heading": f"{'<div>' * 33}<h4>LEY</h4>{'</div>' * 33}", "body": valid_table},
        {
            "heading": f"{'<div>' * 1000}<h4>LEY</h4>{'</div>' * 1000}",
            "body": valid_table,
        },
        {"heading": "<h4>LEY</h3>", "body": valid_table},
        {"heading": "<textarea></div></textarea><h4>LEY</h4>", "body": valid_table},
        {
            "heading": "<textarea><h4></div></textarea><b><h4>LEY</h4>",
            "body": valid_table,
        },
        {"heading": "<h4>L</b>EY</h4>", "body": valid_table + "<span>"},
        {
            "heading": "<h4>LEY</h4>",
            "body": table("dp-firmantes", signers_template.format("<div>")),
        },
        {
            "heading": "<h4>LEY</h4>",
            "body": table("dp-firmantes", signers_template.format("</div>")),
        },
    ]
    next_card = card("2-D-2024", body='<a class="btn btn-info" href="next">ver</a>')
    pages = [page(card("1-D-2024", **fault), next_card, total=7) for fault in faults]
    cards_df = extract_cards(
        make_table("result_pages", [fetch(*item) for item in enumerate(pages)])
    )
    assert_same_rows(
        parse_records(cards_df).select(
            "expediente", "tipo", "titulo", "link", "firmantes"
        ),
        len(faults)
        * [
            ("1-D-2024", "LEY", "TITULO", None, [("GIL",), ("LUNA",)]),
            ("2-D-2024", "PROYECTO DE LEY", "TITULO", "next", []),
        ],
    )


@pytest.mark.parametrize(
    "fault",
    [
        {"body": "<b>" * 33_000},
        {"labels": "<b><i></u>" * 10_000},
        {"labels": "<span>" * 16_000},
        {"labels": "<span><b>Expediente</b>1-D-2024" * 3_000},
        {"labels": "<span>" * 7_000 + "</span>x" * 7_000},
        {"body": "".join(f"<t{number}>" for number in range(14_000))},
        {"body": "<li><ul>" * 12_000},
    ],
)
def test_unclosed_tags_add_under_one_second_of_parse_time(make_table, fault):
    def parse_and_time(html):
        cards_df = extract_cards(
            make_table("result_pages", [fetch(1, html)]).coalesce(1)
        )
        fields = ["expediente", "tipo", "titulo", "meta"]
        records_df = parse_records(
            cards_df.withColumn("raw", F.col("card_html"))
        ).select("raw", *fields)
        records_df.collect()
        start_time = time.perf_counter()
        return records_df.collect(), time.perf_counter() - start_time

    malformed_card = card("1-D-2024", **fault)
    next_card = card("2-D-2024")
    baseline_records, baseline_seconds = parse_and_time(
        page(card("1-D-2024"), next_card)
    )
    records, seconds = parse_and_time(page(malformed_card, next_card))
    assert [record[1:] for record in records] == [
        record[1:] for record in baseline_records
    ]
    assert f'<div class="detalle-proyecto">{records[0].raw}</div>' == malformed_card
    assert seconds - baseline_seconds < 1


def test_textarea_content_is_parsed_as_text(spark):
    fragments_df = spark.createDataFrame(
        [("<textarea><b>&lt;</div></textarea>!",)], "html string"
    )
    assert_same_rows(
        prepare_fragment_variants(fragments_df).select(markup.extract_text("ready")),
        [("<b><</div>!",)] * 2,
    )


def test_parses_tables_into_grids(spark):
    rng = random.Random(2)
    tables_df = spark.createDataFrame(
        [(random_table(rng),) for _ in range(1500)], "html string"
    )

    def index_cells(cells):
        return {
            column: text or None
            for column, text in enumerate(cells or [])
            if text is not None
        }

    for html, grid in tables_df.select(
        "html", html_tables.read_table("html")
    ).collect():
        expected = parse_table_grid(dom.parse(f"<table>{html}</table>").children[0])
        assert (
            index_cells(grid.header),
            list(map(index_cells, grid.rows)),
        ) == expected, html


def test_large_card_is_parsed_without_truncation(make_table):
    rows = "".join(f"<tr><td>N&#209; {n}" for n in range(20_000))
    title = "palabra " * 100_000
    html = page(
        card("1-D-2024", title, body=table("dp-firmantes", f"<tr><th>Firmante{rows}"))
    )
    (record,) = parse_records(
        extract_cards(make_table("result_pages", [fetch(1, html)]))
    ).collect()
    assert record.titulo == title
    assert record.firmantes == [{"Firmante": f"NÑ {n}"} for n in range(20_000)]
