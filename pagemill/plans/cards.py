"""Reports on the bill data extracted from the cards on landed pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions import card, html_tables, labels, markup, tags
from pagemill.functions.binding import compute_once
from pagemill.functions.card import REFERRALS, SIGNERS, STEPS, ChildTable
from pagemill.functions.keys import key_number, key_origin
from pagemill.functions.text import empty_to_null, first_match, null_as_text, parse_date
from pagemill.operators.cards import (
    CARD_KEY,
    CARD_ORDER,
    extract_cards,
    deduplicate_cards,
    get_first_cards,
    extract_keyed_cards,
    get_latest_cards,
    aggregate_card_keywords,
)
from pagemill.operators.fetches import (
    PAGE_KEY_COLUMNS,
    filter_keyword_searches,
    deduplicate_fetches,
)
from pagemill.operators.ranking import last_per_group
from pagemill.operators.records import explode_child_rows, parse_records
from pagemill.operators.sequences import GroupOrder
from pagemill.sources.tables import read_pages


def list_cards(pages: DataFrame) -> DataFrame:
    """Return every card from each successful fetch, with its key and raw inner HTML."""
    return extract_cards(deduplicate_fetches(pages)).select(
        *CARD_KEY, *PAGE_KEY_COLUMNS, "expediente", "card_html"
    )


def list_bills_by_run(pages: DataFrame) -> DataFrame:
    """Return the bills found by each run's keyword searches, numbered in discovery order.

    Each row includes the bill's matching keywords, its card count and the key of its first card.
    """
    cards = extract_keyed_cards(filter_keyword_searches(pages))
    unique_cards = deduplicate_cards(
        cards, "run_id", "keyword", "fetched_at", "expediente"
    )
    tagged_bills = aggregate_card_keywords(unique_cards, ["run_id", "expediente"])
    discovery_order = GroupOrder(["run_id"], CARD_ORDER)
    return discovery_order.position(tagged_bills, "position").select(
        "run_id",
        "expediente",
        (F.col("position") - 1).alias("record_no"),
        "keywords",
        "n_cards",
        *CARD_KEY,
    )


def parse_first_cards(pages: DataFrame) -> DataFrame:
    """Parse each bill's first card into a typed, nested record."""

    def to_structs(table: ChildTable) -> Column:
        return F.transform(table.column, lambda row: F.struct(*table.pick_fields(row)))

    records = parse_records(get_first_cards(extract_keyed_cards(pages)))
    return records.select(
        "expediente",
        key_number().alias("exp_num"),
        key_origin().alias("exp_origin"),
        F.col("anio").alias("exp_year"),
        "tipo",
        "titulo",
        labels.filing_date().alias("filed_on"),
        "link",
        "sumario",
        "meta",
        to_structs(SIGNERS).alias("firmantes"),
        to_structs(REFERRALS)["comision"].alias("giros"),
        to_structs(STEPS).alias("tramites"),
    )


def get_latest_labels(pages: DataFrame) -> DataFrame:
    """Return all labels and values from each bill's latest card, including unknown labels.

    If a card repeats a label, the last value is kept and `n_spans` counts the occurrences.
    """
    cards = extract_keyed_cards(pages)
    latest = get_latest_cards(cards).select(
        "expediente", compute_once(card.label_spans()).alias("spans")
    )
    label_rows = latest.withColumn(
        "etiqueta", F.explode(F.array_distinct("spans.etiqueta"))
    )
    matching_spans = F.filter(
        "spans", lambda span: span["etiqueta"] == F.col("etiqueta")
    )
    value = F.element_at(matching_spans, -1)["valor"]
    return label_rows.select(
        "expediente",
        "etiqueta",
        value.alias("valor"),
        null_as_text(value).alias("valor_text"),
        F.size(matching_spans).alias("n_spans"),
    )


def get_latest_signers(pages: DataFrame) -> DataFrame:
    """Return each bill's signers from the latest card where they were not hidden by a toggle."""
    latest = get_latest_cards(_extract_child_table_html(pages, SIGNERS))
    return explode_child_rows(
        latest, SIGNERS, card.read_rows_as_maps("table_html"), "fetch_id"
    )


def get_longest_step_history(pages: DataFrame) -> DataFrame:
    """Return the rows of each bill's longest step table, breaking ties by the latest card."""
    # A bill's step table rarely changes, so deduplicate first to parse each version only once.
    tables = last_per_group(
        _extract_child_table_html(pages, STEPS),
        ["expediente", "table_html"],
        CARD_ORDER,
    )
    grids = tables.withColumn("grid", html_tables.read_table("table_html"))
    longest = last_per_group(grids, ["expediente"], [F.size("grid.rows"), *CARD_ORDER])
    steps = explode_child_rows(
        longest, STEPS, card.by_header(F.col("grid")), "fetch_id"
    )
    return steps.select(
        "expediente",
        "ord",
        "camara",
        "movimiento",
        "fecha",
        parse_date("fecha").alias("step_date"),
        "resultado",
        "fetch_id",
    )


def track_referrals(pages: DataFrame) -> DataFrame:
    """Return each bill's lower-chamber committee referrals, with first and last seen times."""
    versions = (
        _extract_child_table_html(pages, REFERRALS)
        .distinct()
        .groupBy("expediente", "table_html")
        .agg(
            F.min("fetched_at").alias("first"),
            F.max(F.struct(*CARD_ORDER)).alias("last"),
            F.count("*").alias("n"),
        )
    )
    rows = card.read_rows_as_maps("table_html")
    committees = F.transform(rows, lambda row: REFERRALS.pick_fields(row)[0])
    with_committees = versions.withColumn("listed", compute_once(committees))
    referrals = with_committees.withColumn(
        "comision", F.explode(F.array_distinct("listed"))
    )
    position = (F.array_position("listed", F.col("comision")) - 1).cast("int")
    return (
        referrals.filter(F.isnotnull("comision"))
        .groupBy("expediente", "comision")
        .agg(
            F.max_by(position, "last").alias("ord"),
            F.min("first").alias("first_seen_at"),
            F.max("last.fetched_at").alias("last_seen_at"),
            F.sum("n").alias("n_cards"),
        )
    )


def parse_card_tables(pages: DataFrame) -> DataFrame:
    """Parse all tables on each bill's first card, even irregular ones, into cells with headers."""
    cards = get_first_cards(extract_keyed_cards(pages))
    outer_tables = markup.outermost_elements(card.MARKUP, tags.tag("table"))
    tables = cards.select(
        "expediente", F.posexplode(outer_tables).alias("table_no", "html")
    )
    grid = html_tables.read_table(markup.without_start_tag("html"))
    grids = tables.select(
        "expediente",
        "table_no",
        first_match(markup.attribute("html", "class"), r"\S+").alias("table_class"),
        compute_once(grid).alias("grid"),
    )
    table_cols = ["expediente", "table_no", "table_class"]
    rows = grids.select(
        *table_cols, "grid.header", F.posexplode("grid.rows").alias("ord", "row")
    )
    cells = rows.select(
        *table_cols, "header", "ord", F.posexplode("row").alias("col_no", "cell")
    )
    return cells.filter(F.isnotnull("cell")).select(
        "expediente",
        "table_no",
        "ord",
        "col_no",
        "table_class",
        empty_to_null(F.get("header", "col_no")).alias("header"),
        empty_to_null("cell").alias("cell"),
    )


def build_state_history(pages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each bill's state from its cards over time.

    Returning to an earlier state creates a new version. The current version has a null `valid_to`.
    """
    cards = extract_keyed_cards(pages)
    with_state = cards.withColumn(
        "estado", compute_once(card.label(labels.STATE))
    ).dropna(subset="estado")
    observations = with_state.select(
        "expediente", F.struct(*CARD_ORDER).alias("card"), "estado"
    )
    history_order = GroupOrder(["expediente"], ["card"])
    versions = (
        history_order.spell_number(observations.distinct(), "estado", "version")
        .groupBy("expediente", "version", "estado")
        .agg(
            F.min("card.fetched_at").alias("valid_from"), F.count("*").alias("n_cards")
        )
    )
    # Each `valid_from` is the previous version's `valid_to`. Aggregate to pair them without a window.
    is_own_version = F.col("target") == F.col("version")
    return (
        versions.withColumn(
            "target", F.explode(F.array("version", F.col("version") - 1))
        )
        .filter(F.col("target") > 0)
        .groupBy("expediente", "target")
        .agg(
            F.max(F.when(is_own_version, F.col("estado"))).alias("estado"),
            F.max(F.when(is_own_version, F.col("valid_from"))).alias("valid_from"),
            F.max(F.when(~is_own_version, F.col("valid_from"))).alias("valid_to"),
            F.max(F.when(is_own_version, F.col("n_cards"))).alias("n_cards"),
        )
        .withColumnRenamed("target", "version")
    )


def page_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `list_cards` on the pages in `data_dir`."""
    return list_cards(read_pages(spark, data_dir))


def tagged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `list_bills_by_run` on the pages in `data_dir`."""
    return list_bills_by_run(read_pages(spark, data_dir))


def parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `parse_first_cards` on the pages in `data_dir`."""
    return parse_first_cards(read_pages(spark, data_dir))


def card_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `get_latest_labels` on the pages in `data_dir`."""
    return get_latest_labels(read_pages(spark, data_dir))


def card_signers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `get_latest_signers` on the pages in `data_dir`."""
    return get_latest_signers(read_pages(spark, data_dir))


def card_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `get_longest_step_history` on the pages in `data_dir`."""
    return get_longest_step_history(read_pages(spark, data_dir))


def card_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `track_referrals` on the pages in `data_dir`."""
    return track_referrals(read_pages(spark, data_dir))


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `parse_card_tables` on the pages in `data_dir`."""
    return parse_card_tables(read_pages(spark, data_dir))


def bill_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_state_history` on the pages in `data_dir`."""
    return build_state_history(read_pages(spark, data_dir))


def _extract_child_table_html(pages: DataFrame, table: ChildTable) -> DataFrame:
    """Return the cards containing `table`, keeping only its HTML to reduce shuffle size."""
    html = compute_once(card.table_html(table)).alias("table_html")
    return (
        extract_keyed_cards(pages)
        .select("expediente", *CARD_ORDER, html)
        .dropna(subset="table_html")
    )
