"""Parameter sheets: saved searches, with one row per field of the site's search form."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions.text import clean_items, is_blank
from pagemill.schemas import TABLE_SCHEMAS
from pagemill.vocabulary import APPROVAL, LOWER_CHAMBER, REPORT, UPPER_CHAMBER

# The fields of the search form, in the form's order.
TYPE = "strTipo"
NUMBER = "strNumExp"
ORIGIN = "strNumExpOrig"
YEAR = "strNumExpAnio"
CHAMBER = "strCamIni"
SIGNER = "strFirmante"
COMMITTEE = "strComision"
FILED_FROM = "strFechaInicio"
FILED_TO = "strFechaFin"
KEYWORDS = "strPalabras"
AGENDA_NUMBER = "strOrdenDelDiaNro"
AGENDA_YEAR = "strOrdenDelDiaAnio"
LAW = "strLey"
STEP_FIELDS = {
    "strDictamenDiputados": (REPORT, LOWER_CHAMBER),
    "strDictamenSenado": (REPORT, UPPER_CHAMBER),
    "strAprobadoDiputados": (APPROVAL, LOWER_CHAMBER),
    "strAprobadoSenado": (APPROVAL, UPPER_CHAMBER),
}
SHOW_STEPS = "strMostrarTramites"
SHOW_REPORTS = "strMostrarDictamenes"
SHOW_SIGNERS = "strMostrarFirmantes"
SHOW_COMMITTEES = "strMostrarComisiones"

TEXT_FIELDS = (TYPE, CHAMBER, SIGNER, COMMITTEE, LAW)
INTEGER_FIELDS = (NUMBER, YEAR, AGENDA_NUMBER, AGENDA_YEAR)
DATE_FIELDS = (FILED_FROM, FILED_TO)
PREDICATES = (*TEXT_FIELDS, ORIGIN, *INTEGER_FIELDS, *DATE_FIELDS, *STEP_FIELDS)
TOGGLES = (SHOW_STEPS, SHOW_REPORTS, SHOW_SIGNERS, SHOW_COMMITTEES)
FORM_FIELDS = (KEYWORDS, *PREDICATES, *TOGGLES)

_FORM_DATE_FORMAT = "dd/MM/yy"
# Enough optional digits to format any double without scientific notation.
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340


def read_sheets_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read sheet rows from CSV. The header must match the `search_params` schema."""
    reader = spark.read.schema(TABLE_SCHEMAS["search_params"])
    return reader.csv(
        path,
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        mode="FAILFAST",
    )


def resolve_param_values(params: DataFrame) -> DataFrame:
    """Return the last non-empty row for each sheet and field.

    `kind` says which value column is used, and `form_text` is that value formatted for the form.
    """
    kind = (
        F.when(F.isnotnull("date_value"), "date")
        .when(F.isnotnull("number_value") & ~F.isnan("number_value"), "number")
        .when(~is_blank("text_value"), "text")
    )
    param_row = F.struct(
        "row_no", "kind", _form_text().alias("form_text"), "date_value"
    )
    return (
        params.withColumn("kind", kind)
        .dropna(subset=["param", "kind"])
        .groupBy("sheet_id", "param")
        .agg(F.max(param_row).alias("line"))
        .select("sheet_id", "param", "line.*")
    )


def get_keyword_cells(params: DataFrame) -> DataFrame:
    """Return each sheet's keyword cell as `form_text`, omitting sheets where it is empty."""
    return resolve_param_values(params.filter(F.col("param") == KEYWORDS)).select(
        "sheet_id", "form_text"
    )


def split_keywords(cell: Column | str) -> Column:
    """Split a comma-separated cell into distinct, trimmed, non-blank keywords, preserving order."""
    return clean_items(F.split(cell, ","))


def get_sheet_keywords(params: DataFrame) -> DataFrame:
    """Return one row per sheet and keyword."""
    keyword = F.explode(split_keywords("form_text"))
    return get_keyword_cells(params).select("sheet_id", keyword.alias("keyword"))


def get_run_keywords(params: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per logged run and keyword of its sheet."""
    return runs.join(get_sheet_keywords(params), "sheet_id").select("run_id", "keyword")


def _form_text() -> Column:
    # Adding zero normalizes -0.0 to 0.0.
    number = F.nanvl(F.col("number_value") + 0.0, F.lit(None))
    return F.coalesce(
        F.date_format("date_value", _FORM_DATE_FORMAT),
        F.call_function("format_number", number, F.lit(_PLAIN_DECIMAL_FORMAT)),
        "text_value",
    )
