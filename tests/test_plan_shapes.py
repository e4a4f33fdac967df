"""Test the physical plan properties that determine query cost at scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import functions as F

from pagemill.catalog import QUERIES
from pagemill.functions.card import MARKUP
from pagemill.functions.page import cards as page_cards
from pagemill.jobs.keyword_harvest import document_changes
from pagemill.jobs.rerun_digest import card_versions
from pagemill.jobs.store_updates import keyword_hits
from pagemill.operators import fetches
from pagemill.operators.cards import (
    CARD_KEY,
    add_card_html,
    get_first_cards,
    extract_keyed_cards,
    scan_pages,
    scan_cards,
)
from pagemill.operators.fetches import get_fetch_states, filter_keyword_searches
from pagemill.operators.sequences import GroupOrder
from pagemill.plans.cards import list_cards
from pagemill.plans.signers import cluster_names
from pagemill.sinks.document_table import record_store
from pagemill.sources.tables import read_table
from pagemill.workspace import materialize
from tests.support.markup import ERROR_PAGE, card, fetch, page
from tests.support.rows import assert_same_rows


@pytest.fixture(scope="module")
def pages(spark, data_dir):
    return read_table(spark, data_dir, "result_pages")


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_plan_operators(df):
    """Return the physical plan's operator names in reverse execution order."""
    return re.findall(r"[+:]- (?:\*\(\d+\) )?(\w+)", get_executed_plan(df))


def get_scanned_columns(df):
    return ",".join(re.findall(r"FileScan parquet \[(.*?)\]", get_executed_plan(df)))


def test_card_extraction_has_no_shuffle_and_one_python_operator(pages):
    jvm_operators = {"FileScan", "ColumnarToRow", "Filter", "Generate", "Project"}
    assert [
        op
        for op in get_plan_operators(extract_keyed_cards(pages))
        if op not in jvm_operators
    ] == ["ArrowEvalPython"]


def test_only_error_and_malformed_pages_reach_python_udf(
    spark, samples, make_table, monkeypatch
):
    sample = read_table(spark, f"{samples}/sf0.01", "result_pages")
    raw_pages = sample.union(
        make_table("result_pages", [fetch(-1, page(card("1/2020", "<b>")))])
    )
    failed = (
        get_fetch_states(raw_pages)
        .filter("state = 'failed'")
        .select("fetch_id")
        .collect()
    )
    # Stub the Python parser so that every page it receives becomes an error page.
    monkeypatch.setattr(
        fetches, "mark_ends", lambda html: F.when(F.isnotnull(html), ERROR_PAGE)
    )
    udf_parsed = fetches.classify_fetches(raw_pages, cards=page_cards).filter(
        "state = 'failed'"
    )
    assert_same_rows(udf_parsed.select("fetch_id").distinct(), [(-1,), *failed])


def test_filters_do_not_duplicate_extraction_expressions(pages):
    plan = get_executed_plan(get_first_cards(extract_keyed_cards(pages)))
    assert plan.count("Error del servidor 500") == 1
    assert plan.count(r"(?<!\p{Nd})") == 1


def test_search_filter_is_pushed_below_html_parsing(pages):
    operators = get_plan_operators(filter_keyword_searches(extract_keyed_cards(pages)))
    assert operators[-3:] == ["Filter", "ColumnarToRow", "FileScan"]


def test_fetch_deduplication_does_not_shuffle_html(pages):
    post_extraction_plan = get_executed_plan(get_fetch_states(pages)).partition(
        "Generate"
    )[0]
    assert "Exchange" in post_extraction_plan and "html" not in post_extraction_plan


def test_get_first_cards_applies_group_limit_before_shuffle(pages):
    operators = get_plan_operators(get_first_cards(extract_keyed_cards(pages)))
    assert operators[operators.index("Exchange") + 1] == "WindowGroupLimit"


def test_list_cards_shuffles_only_duplicate_fetches(pages):
    operators = get_plan_operators(list_cards(pages))
    assert (
        operators.count("Exchange") == 1
        and "BroadcastHashJoin" in operators[operators.index("Exchange") :]
    )


def test_keyword_aggregation_does_not_shuffle_html(pages):
    post_extraction_plan = get_executed_plan(keyword_hits(pages)).partition("Generate")[
        0
    ]
    assert "Exchange" in post_extraction_plan and "html" not in post_extraction_plan


def get_formatted_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_shuffled_columns(df):
    """Return the set of input column names for each shuffle."""
    inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", get_formatted_plan(df)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def test_scan_cards_drops_html_of_keyed_cards(pages):
    scanned = scan_cards(pages)
    assert not any(
        {"html", MARKUP} & columns for columns in get_shuffled_columns(scanned)
    )
    counts = scanned.filter("card_html IS NOT NULL").select(
        F.count("*"), F.count("expediente")
    )
    assert counts.first()[0] > 0 == counts.first()[1]


def test_add_card_html_shuffles_only_requested_cards(pages):
    card_keys = materialize(
        extract_keyed_cards(pages).select(CARD_KEY).distinct().limit(7)
    )
    cards_with_html = add_card_html(card_keys, pages)
    assert not any(
        "html" in columns for columns in get_shuffled_columns(cards_with_html)
    )
    assert len(cards_with_html.collect()) == 7
    plan = get_formatted_plan(cards_with_html)
    assert (
        max(map(float, re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", plan))) <= 14
    )


def test_group_order_combines_slices_without_shuffling_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(9000).selectExpr("IF(id % 3 = 0, -1, id div 3) AS key", "id")
    numbered = GroupOrder(["key"], ["id"], n_slices=8).position(df, "position")
    assert max(row.position for row in numbered.collect()) == 3000
    plan = get_formatted_plan(numbered)
    assert max(map(float, re.findall(r"QueryStage.*rowCount=([^)]+)", plan))) < 100


def test_reruns_are_compared_by_digests(pages):
    versions = card_versions(pages)
    assert "Exchange" not in get_plan_operators(versions)
    assert not {"html", "card_html", MARKUP} & set(versions.columns)


def test_only_documents_with_new_keywords_are_read(spark, make_table, tmp_path):
    def get_changes(keyword, *keys):
        raw_pages = make_table(
            "result_pages", [fetch(1, page(*map(card, keys)), keyword)]
        )
        scan = scan_pages(raw_pages)
        return document_changes(scan.bills, store, scan.records)

    store = record_store(spark, str(tmp_path / "a store"))
    store.write(get_changes("agua", "1/2020", "1/2024"))
    store.write(get_changes("agua", "2/2024"))
    no_changes = get_changes("agua", "1/2020", "1/2024", "2/2024")
    assert (
        "json" not in get_executed_plan(no_changes).lower()
        and no_changes.collect() == []
    )
    updates = get_changes("luz", "2/2024")
    assert sum(file.endswith(".json") for file in updates.inputFiles()) == 1
    assert_same_rows(
        updates.select("expediente", "keywords"), [("2/2024", ["agua", "luz"])]
    )


def test_saved_searches_use_only_equi_joins(spark, data_dir):
    joins = {
        op
        for op in get_plan_operators(QUERIES["bill_search"](spark, data_dir))
        if "Join" in op
    }
    assert joins and joins <= {"BroadcastHashJoin", "SortMergeJoin", "ShuffledHashJoin"}


def test_name_edit_patterns_are_never_broadcast(make_table, written_plans):
    # These names are synthetic test data.
    names = ["PÉREZ", "PÉREZ", "Perez", "PERES", "PERE", "GIL", "?", "", None]
    rows = [
        (f"{number}/2020", 0, name, None, None) for number, name in enumerate(names)
    ]
    clusters = cluster_names(make_table("bill_signers", rows))
    variants = [(name, names.count(name), "PÉREZ", 4) for name in names[1:5]]
    assert_same_rows(clusters, variants + [(name, 1, name, 1) for name in names[5:8]])
    pattern_plans = [plan for plan in written_plans if "pattern#" in plan]
    assert pattern_plans and not any("Broadcast" in plan for plan in pattern_plans)
