"""Run all saved searches against the stored bills in one pass.

Both sides are encoded as *terms* of the form `field=value`. A bill has a term for every form field
it satisfies, and a sheet requires a term for each predicate it sets. Each sheet is joined to the
bills using one selective term, its *anchor*, as the join key, and the other predicates are applied
after the join. Cost therefore scales with the number of candidate matches rather than with the
cross product of sheets and bills.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.functions import labels
from pagemill.functions.keys import key_number, key_origin, key_year
from pagemill.functions.labels import filing_date, label
from pagemill.functions.text import or_empty, parse_date, parse_integer, strip
from pagemill.operators.joins import lookup
from pagemill.operators.reshape import union_all
from pagemill.operators.substrings import MAX_INLINE_PHRASES, PhraseFinder
from pagemill.sources import sheets
from pagemill.workspace import materialize

# Anchor fields for sheets without keywords, from most to least selective.
_FIELDS_BY_SELECTIVITY = (
    sheets.LAW,
    sheets.NUMBER,
    sheets.AGENDA_NUMBER,
    sheets.SIGNER,
    sheets.COMMITTEE,
    sheets.AGENDA_YEAR,
    sheets.YEAR,
    *sheets.STEP_FIELDS,
    sheets.ORIGIN,
    sheets.TYPE,
    sheets.CHAMBER,
)
_FILED_IN = "filed"
_WILDCARD_TERM = "*"


def compile_sheets(params: DataFrame) -> DataFrame:
    """Compile the search parameters into one row of predicates per sheet.

    Columns: `sheet_id`, `wanted` (keywords), `required` (terms), `filed_from`, `filed_to`,
    `signer`, `committee`, `toggles` (those enabled) and `unreadable` (fields that failed to parse,
    which no bill satisfies).
    """
    field, text = F.col("param"), strip("form_text")
    value = (
        F.when(field.isin(*sheets.INTEGER_FIELDS), parse_integer(text).cast("string"))
        .when(
            field.isin(*sheets.DATE_FIELDS),
            F.coalesce("date_value", parse_date(text)).cast("string"),
        )
        .when(field.isin(*sheets.STEP_FIELDS), "")
        .when(field == sheets.ORIGIN, F.upper(text))
        .otherwise(text)
    )
    form_params = sheets.resolve_param_values(params).filter(
        field.isin(*sheets.FORM_FIELDS)
    )
    entries = form_params.select("sheet_id", F.struct(field, value).alias("entry"))
    forms = (
        union_all([entries, params.select("sheet_id")])
        .groupBy("sheet_id")
        .agg(F.map_from_entries(F.collect_list("entry")).alias("form"))
    )
    form = F.col("form")
    required = F.transform(
        F.lit(list(_FIELDS_BY_SELECTIVITY)), lambda name: _encode_term(name, form[name])
    )
    compiled = forms.select(
        "sheet_id",
        sheets.split_keywords(form[sheets.KEYWORDS]).alias("wanted"),
        F.array_compact(required).alias("required"),
        form[sheets.FILED_FROM].cast("date").alias("filed_from"),
        form[sheets.FILED_TO].cast("date").alias("filed_to"),
        form[sheets.SIGNER].alias("signer"),
        form[sheets.COMMITTEE].alias("committee"),
        F.array_intersect(F.map_keys(form), F.lit(list(sheets.TOGGLES))).alias(
            "toggles"
        ),
        F.map_keys(F.map_filter(form, lambda _, value: F.isnull(value))).alias(
            "unreadable"
        ),
    )
    return materialize(compiled)


def search_bills(
    params: DataFrame,
    bills: DataFrame,
    signers: DataFrame,
    referrals: DataFrame,
    steps: DataFrame,
) -> DataFrame:
    """Return one row per sheet and matching bill, with matched `keywords`, `toggles` and `tipo`.

    A bill must satisfy every predicate that is set, and its title must contain one of the keywords
    if any are given. An empty sheet matches every bill; one with an unparseable value matches none.
    """
    searches = compile_sheets(params).filter(F.size("unreadable") == 0)
    anchored_searches = searches.withColumn("anchor", F.explode(_anchor_terms()))
    candidates = (
        _with_terms(searches, bills, signers, referrals, steps)
        .withColumn("anchor", F.explode_outer(_bill_join_terms(anchored_searches)))
        .join(anchored_searches, "anchor")
        .withColumn("keywords", F.array_intersect("wanted", "in_title"))
    )
    filed_on = F.col("filed_on")
    # The join yields one row per keyword found in the title. Keep the first to avoid duplicates.
    is_first_keyword = F.col("anchor") == _encode_term(
        sheets.KEYWORDS, F.get("keywords", 0)
    )
    matches = candidates.filter(
        F.forall("required", lambda term: F.array_contains("terms", term))
        & (F.isnull("filed_from") | (filed_on >= F.col("filed_from")))
        & (F.isnull("filed_to") | (filed_on <= F.col("filed_to")))
        & ((F.size("wanted") == 0) | is_first_keyword)
    )
    return matches.select("sheet_id", "expediente", "keywords", "toggles", "tipo")


def find_failed_predicates(
    params: DataFrame, candidates: DataFrame, bills: DataFrame, *children: DataFrame
) -> DataFrame:
    """Add `failed_params`, the sorted search parameters that each candidate's bill fails to match.

    Each candidate has a `sheet_id`, a `keyword` from that sheet and a stored bill's `expediente`.
    """
    searches = compile_sheets(params)
    keys = candidates.select("expediente").distinct()
    filtered_dfs = (
        lookup(df, keys, "expediente", how="left_semi") for df in (bills, *children)
    )
    enriched = lookup(candidates, _with_terms(searches, *filtered_dfs), "expediente")
    filed_on = F.col("filed_on")
    checks = {
        sheets.KEYWORDS: F.array_contains("in_title", F.col("keyword")),
        sheets.FILED_FROM: F.isnull("filed_from") | (filed_on >= F.col("filed_from")),
        sheets.FILED_TO: F.isnull("filed_to") | (filed_on <= F.col("filed_to")),
    }
    failed_params = F.concat(
        "unreadable",
        F.transform(
            F.array_except("required", "terms"), lambda x: F.substring_index(x, "=", 1)
        ),
        F.array(
            *(
                F.when(condition, None).otherwise(name)
                for name, condition in checks.items()
            )
        ),
    )
    return lookup(enriched, searches, "sheet_id").select(
        *candidates.columns,
        F.sort_array(F.array_compact(failed_params)).alias("failed_params"),
    )


def _with_terms(
    searches: DataFrame, bills: DataFrame, *children: DataFrame
) -> DataFrame:
    """Extend the output of `_describe` with `terms`, the combined bill and child row terms."""
    bill_terms = _describe(bills, searches)
    joined = bill_terms.join(
        _collect_child_terms(searches, *children), "expediente", "left"
    )
    return joined.withColumn("terms", F.concat("own_terms", or_empty("child_terms")))


def _encode_term(field: Column | str, value: Column) -> Column:
    return F.concat(F.lit(field), F.lit("="), value.cast("string"))


def _encode_terms(field: str, values: Column | str) -> Column:
    return F.transform(values, lambda value: _encode_term(field, value))


def _anchor_terms() -> Column:
    """Return the terms used as a sheet's join keys. A matching bill must have at least one."""
    first_year = F.greatest(F.year("filed_from"), F.lit(1900))
    last_year = F.least(F.year("filed_to"), F.lit(2099))
    has_dates = F.isnotnull(F.coalesce("filed_from", "filed_to"))
    return (
        F.when(F.size("wanted") > 0, _encode_terms(sheets.KEYWORDS, "wanted"))
        .when(F.size("required") > 0, F.slice("required", 1, 1))
        .when(has_dates, _encode_terms(_FILED_IN, F.sequence(first_year, last_year)))
        .otherwise(F.array(F.lit(_WILDCARD_TERM)))
    )


def _bill_join_terms(anchored_searches: DataFrame) -> Column:
    """Return a bill's join terms, prefiltered to the anchors if there are few enough to inline."""
    anchors = anchored_searches.select("anchor").distinct().take(MAX_INLINE_PHRASES + 1)
    if len(anchors) > MAX_INLINE_PHRASES:
        return F.col("terms")
    return F.filter("terms", lambda term: term.isin([anchor for (anchor,) in anchors]))


def _describe(bills: DataFrame, searches: DataFrame) -> DataFrame:
    """Return each bill with the search keywords in its title and the terms from its own columns."""
    finder = PhraseFinder(searches.select(F.explode("wanted")), ignore_case=True)
    enriched = finder.add_found(bills, "titulo", "in_title").withColumns(
        {"filed_on": filing_date(), "agenda": F.split(label(labels.AGENDA), "/")}
    )
    values = {
        sheets.TYPE: F.col("tipo"),
        sheets.NUMBER: key_number(),
        sheets.ORIGIN: key_origin(),
        sheets.YEAR: key_year(),
        sheets.CHAMBER: label(labels.CHAMBER),
        sheets.LAW: label(labels.LAW),
        sheets.AGENDA_NUMBER: parse_integer(F.get("agenda", 0)),
        sheets.AGENDA_YEAR: parse_integer(F.get("agenda", 1)),
        _FILED_IN: F.year("filed_on"),
    }
    scalar_terms = F.array(
        F.lit(_WILDCARD_TERM),
        *(_encode_term(field, value) for field, value in values.items()),
    )
    terms = F.concat(
        F.array_compact(scalar_terms), _encode_terms(sheets.KEYWORDS, "in_title")
    )
    return enriched.select(
        "expediente", "tipo", "filed_on", "in_title", terms.alias("own_terms")
    )


def _collect_child_terms(
    searches: DataFrame, signers: DataFrame, referrals: DataFrame, steps: DataFrame
) -> DataFrame:
    """Collect the terms satisfied by each bill's child rows.

    Signer and committee terms are limited to the values that the sheets search for.
    """

    def match_terms(
        df: DataFrame, text_col: str, phrase_col: str, field: str
    ) -> DataFrame:
        matches = PhraseFinder(searches.select(phrase_col)).add_found(
            df, text_col, "found"
        )
        return matches.select(
            "expediente", F.explode(_encode_terms(field, "found")).alias("term")
        )

    step_term = F.coalesce(
        *(
            F.when(
                (F.col("movimiento") == step) & (F.col("camara") == chamber),
                f"{field}=",
            )
            for field, (step, chamber) in sheets.STEP_FIELDS.items()
        )
    )
    terms = union_all(
        [
            match_terms(signers, "firmante", "signer", sheets.SIGNER),
            match_terms(referrals, "comision", "committee", sheets.COMMITTEE),
            steps.select("expediente", step_term.alias("term")).dropna(),
        ]
    )
    return terms.groupBy("expediente").agg(F.collect_set("term").alias("child_terms"))
