"""Column expressions for a stored bill's free-form labels and keyword list."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagemill.functions.text import clean_items, parse_date, strip_to_null

# Labels that the jobs depend on, spelled as they appear on the site.
CHAMBER = "Iniciado en"
FILED = "Fecha"
STATE = "Estado"
AGENDA = "Orden del Dia"
LAW = "Ley"
REFILES = "Reproduce"
TREATED_WITH = "Tratado con"


def label(name: Column | str, meta: Column | str = "meta") -> Column:
    """Return the stripped value of the label's last entry, or null if it is blank or missing."""
    entries = F.filter(meta, lambda entry: entry["etiqueta"] == name)
    return strip_to_null(F.try_element_at(entries, F.lit(-1))["valor"])


def label_entry(name: Column, value: Column) -> Column:
    """Build a label entry as an `(etiqueta, valor)` struct."""
    return F.struct(name.alias("etiqueta"), value.alias("valor"))


def filing_date(meta: Column | str = "meta") -> Column:
    """Parse the bill's filing date from its labels."""
    return parse_date(label(FILED, meta))


def stored_keywords() -> Column:
    """Return the bill's stripped, non-blank keywords, deduplicated in order of first occurrence."""
    return clean_items("keywords")
