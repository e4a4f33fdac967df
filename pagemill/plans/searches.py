"""Run the saved search parameter sheets against the stored bills instead of the site."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions.binding import compute_once
from pagemill.functions.card import REFERRALS, SIGNERS, STEPS
from pagemill.functions.keys import key_year
from pagemill.functions.text import or_empty, words
from pagemill.operators.joins import lookup
from pagemill.operators.ranking import top_n_per_group
from pagemill.operators.records import nest_child_rows
from pagemill.operators.reshape import union_all
from pagemill.operators.search import search_bills
from pagemill.sources import sheets
from pagemill.sources.tables import (
    read_bill_texts,
    read_child_tables,
    read_table,
    read_tables,
)
from pagemill.vocabulary import REPORT
from pagemill.workspace import materialize

# The BM25 parameters for term saturation and length normalisation.
_K1, _B = 1.2, 0.75


def list_form_values(params: DataFrame) -> DataFrame:
    """Return each sheet's populated fields with the text to submit in the site's search form."""
    values = sheets.resolve_param_values(params)
    is_known = F.col("param").isin(*sheets.FORM_FIELDS).alias("is_known")
    return values.select("sheet_id", "param", "row_no", "kind", "form_text", is_known)


def build_requests(params: DataFrame, runs: DataFrame) -> DataFrame:
    """Build the search requests a fetcher must submit for each logged run, one per keyword.

    `form` lists the populated non-keyword fields and their text, sorted by field name. A run
    without keywords produces one request with an empty keyword.
    """
    is_keywords = F.col("param") == sheets.KEYWORDS
    entry = F.when(~is_keywords, F.struct("param", "form_text"))
    forms = (
        sheets.resolve_param_values(
            params.filter(F.col("param").isin(*sheets.FORM_FIELDS))
        )
        .groupBy("sheet_id")
        .agg(
            F.sort_array(F.collect_list(entry)).alias("form"),
            F.max(F.when(is_keywords, F.col("form_text"))).alias("cell"),
        )
    )
    keyword = F.posexplode_outer(sheets.split_keywords("cell")).alias("seq", "keyword")
    requests = runs.join(forms, "sheet_id", "left").select(
        "run_id", keyword, or_empty("form").alias("form")
    )
    return requests.fillna({"seq": 0, "keyword": ""})


def add_display_lists(hits: DataFrame, child_tables: list[DataFrame]) -> DataFrame:
    """Add the lists enabled by each sheet's display toggles to its hits; the others are null."""
    hits = materialize(hits.select("sheet_id", "expediente", "toggles"))
    display_specs = {
        SIGNERS: ([sheets.SHOW_SIGNERS], ["firmante"]),
        REFERRALS: ([sheets.SHOW_COMMITTEES], ["comision"]),
        STEPS: ([sheets.SHOW_STEPS, sheets.SHOW_REPORTS], ["movimiento", "fecha"]),
    }
    enriched_hits = hits
    for (table, (toggles, fields)), child_df in zip(
        display_specs.items(), child_tables, strict=True
    ):
        enabled_hits = hits.filter(F.arrays_overlap("toggles", F.lit(toggles)))
        child_rows = child_df.select("expediente", "ord", *fields)
        nested_rows = nest_child_rows(
            child_rows.join(enabled_hits, "expediente", "left_semi"), table
        )
        enriched_hits = enriched_hits.join(nested_rows, "expediente", "left")

    def show_if_enabled(toggle: str, items: Column | str) -> Column:
        return F.when(F.array_contains("toggles", toggle), or_empty(items))

    reports = F.filter("tramites", lambda step: step["movimiento"] == REPORT)
    return enriched_hits.select(
        "sheet_id",
        "expediente",
        show_if_enabled(sheets.SHOW_SIGNERS, "firmantes.firmante").alias("firmantes"),
        show_if_enabled(sheets.SHOW_COMMITTEES, "giros.comision").alias("comisiones"),
        show_if_enabled(sheets.SHOW_STEPS, "tramites.movimiento").alias("tramites"),
        show_if_enabled(sheets.SHOW_REPORTS, reports["fecha"]).alias("dictamenes"),
    )


def count_facets(
    hits: DataFrame, signers: DataFrame, referrals: DataFrame
) -> DataFrame:
    """Count each sheet's hits by type, year, committee and bloc to help narrow the search."""

    def select_facet(
        df: DataFrame, name: str, value: Column, *key_columns: str
    ) -> DataFrame:
        facet_rows = df.select(
            *key_columns, F.lit(name).alias("facet"), value.alias("facet_value")
        )
        return facet_rows.dropna(subset="facet_value")

    hits = materialize(hits.select("sheet_id", "expediente", "tipo"))
    child_facets = union_all(
        [
            select_facet(referrals, "comision", F.col("comision"), "expediente"),
            select_facet(signers, "bloque", F.col("bloque"), "expediente"),
        ]
    )
    facets = union_all(
        [
            select_facet(hits, "tipo", F.col("tipo"), "sheet_id"),
            select_facet(hits, "year", key_year().cast("string"), "sheet_id"),
            hits.join(child_facets.distinct(), "expediente"),
        ]
    )
    counts = facets.groupBy("sheet_id", "facet", "facet_value").agg(
        F.count("*").alias("n_bills")
    )
    return counts.join(
        hits.groupBy("sheet_id").agg(F.count("*").alias("n_hits")), "sheet_id"
    )


def rank_titles(params: DataFrame, bills: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the `top_n` bills per sheet, ranking titles by BM25 against its keyword terms."""
    keywords = sheets.get_sheet_keywords(params)
    terms = keywords.select(
        "sheet_id", F.explode(words("keyword")).alias("term")
    ).distinct()
    titles = (
        bills.select("expediente", compute_once(words("titulo")).alias("words"))
        .withColumn("length", F.size("words"))
        .filter(F.col("length") > 0)
    )
    n_titles, mean_length = titles.agg(F.count("*"), F.avg("length")).first()
    postings = materialize(
        titles.select("expediente", "length", F.explode("words").alias("term"))
        .join(terms, "term", "left_semi")
        .groupBy("term", "expediente", "length")
        .agg(F.count("*").alias("tf"))
    )
    doc_freq, tf = F.count("*"), F.col("tf")
    idf = F.log(1 + (n_titles - doc_freq + 0.5) / (doc_freq + 0.5))
    weights = terms.join(postings.groupBy("term").agg(idf.alias("idf")), "term")
    length_norm = _K1 * (1 - _B + _B * F.col("length") / F.lit(mean_length))
    scores = (
        lookup(postings, weights, "term")
        .groupBy("sheet_id", "expediente")
        .agg(F.sum(F.col("idf") * (_K1 + 1) * tf / (tf + length_norm)).alias("score"))
    )
    top_hits = top_n_per_group(
        scores, ["sheet_id"], [F.round("score", 6).desc(), "expediente"], top_n
    )
    return top_hits.select("sheet_id", "rank", "expediente", "score")


def sheet_form_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `list_form_values` on the sheets in `data_dir`."""
    return list_form_values(read_table(spark, data_dir, "search_params"))


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_requests` on the sheets and runs in `data_dir`."""
    params, runs = read_tables(spark, data_dir, "search_params", "harvest_runs")
    return build_requests(params, runs)


def ranked_title_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `rank_titles` on the sheets and bills in `data_dir`."""
    params = read_table(spark, data_dir, "search_params")
    return rank_titles(params, read_bill_texts(spark, data_dir))


def bill_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bills that match each sheet, with the keywords matched in each title."""
    return _load_search_hits(spark, data_dir).select(
        "sheet_id", "expediente", "keywords"
    )


def bill_search_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `add_display_lists` on the search hits for the sheets in `data_dir`."""
    return add_display_lists(
        _load_search_hits(spark, data_dir), read_child_tables(spark, data_dir)
    )


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `count_facets` on the search hits for the sheets in `data_dir`."""
    signers, referrals = read_tables(spark, data_dir, "bill_signers", "bill_referrals")
    return count_facets(_load_search_hits(spark, data_dir), signers, referrals)


def _load_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    params = read_table(spark, data_dir, "search_params")
    bills = read_bill_texts(spark, data_dir)
    return search_bills(params, bills, *read_child_tables(spark, data_dir))
