"""Bill lineage: law citations, families of related bills and refiling chains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions import labels
from pagemill.functions.keys import key_year
from pagemill.functions.labels import filing_date, label
from pagemill.functions.text import all_matches
from pagemill.operators.graphs import find_roots, label_components
from pagemill.operators.joins import lookup
from pagemill.sources.tables import read_table
from pagemill.workspace import materialize

# Matches the word "ley" followed by a number with optional dots as thousands separators.
_CITATION_PATTERN = r"(?<!\p{L})[Ll][Ee][Yy] ([0-9]++(?:\.[0-9]{3})*+)"


def find_citations(bills: DataFrame) -> DataFrame:
    """Return each law cited in a title with its citing bill count, year range and enacting bill."""
    law_numbers = F.transform(
        all_matches("titulo", _CITATION_PATTERN, 1), lambda n: F.translate(n, ".", "")
    )
    cited_laws = (
        bills.select(
            "expediente", F.explode(F.array_distinct(law_numbers)).alias("ley")
        )
        .groupBy("ley")
        .agg(
            F.count("*").alias("n_citing"),
            F.min(key_year()).alias("first_year"),
            F.max(key_year()).alias("last_year"),
        )
    )
    enacted_laws = bills.groupBy(label(labels.LAW).alias("ley")).agg(
        F.min("expediente").alias("enacted_by")
    )
    return cited_laws.join(enacted_laws, "ley", "left")


def group_families(bills: DataFrame) -> DataFrame:
    """Group stored bills into families: connected components of refiling and joint treatment links.

    A key missing from the store still connects the bills that reference it, but is not a member.
    """
    referenced_key = F.explode(
        F.array(label(labels.REFILES), label(labels.TREATED_WITH))
    )
    edges = bills.select(F.col("expediente").alias("src"), referenced_key.alias("dst"))
    nodes = bills.select("expediente", F.isnotnull(label(labels.LAW)).alias("is_law"))
    members = label_components(nodes, "expediente", edges)
    families = members.groupBy("component").agg(
        F.min("expediente").alias("family"),
        F.count("*").alias("family_size"),
        F.bool_or("is_law").alias("has_law"),
    )
    return lookup(members, families, "component").drop("component", "is_law")


def trace_refilings(bills: DataFrame) -> DataFrame:
    """Trace each refiled bill to its original filing; `in_loop` flags chains that reach a cycle."""
    filings = materialize(
        bills.select(
            F.col("expediente").alias("node"),
            label(labels.REFILES).alias("parent"),
            filing_date().alias("filed_on"),
        )
    )
    refilings = filings.dropna(subset="parent")
    root_filings = filings.selectExpr(
        "node AS root", "true AS stored", "filed_on AS first_on"
    )
    chains = (
        find_roots(refilings).join(refilings, "node").join(root_filings, "root", "left")
    )
    return chains.select(
        F.col("node").alias("expediente"),
        "root",
        "depth",
        F.when(F.isnotnull("root"), F.isnotnull("stored")).alias("root_stored"),
        F.datediff("filed_on", "first_on").alias("days_since_root"),
        F.isnull("root").alias("in_loop"),
    )


def law_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `find_citations` on the bills in `data_dir`."""
    return find_citations(read_table(spark, data_dir, "bills"))


def bill_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `group_families` on the bills in `data_dir`."""
    return group_families(read_table(spark, data_dir, "bills"))


def refiling_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `trace_refilings` on the bills in `data_dir`."""
    return trace_refilings(read_table(spark, data_dir, "bills"))
