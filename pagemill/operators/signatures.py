"""Derive signatures and the endorsement and co-signer graphs from the stored signer rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.functions.keys import key_year
from pagemill.operators.overlap import find_overlapping_pairs
from pagemill.operators.ranking import first_per_group
from pagemill.vocabulary import APPROVAL


def signatures(signers: DataFrame) -> DataFrame:
    """Return one row per bill and non-null signer, with `leads` flagging the lead signer."""
    named = signers.filter(F.isnotnull("firmante"))
    return named.groupBy("expediente", "firmante").agg(
        F.bool_or(F.col("ord") == 0).alias("leads")
    )


def get_lead_entries(df: DataFrame, column: str) -> DataFrame:
    """Return each bill's non-null value at `ord` 0 of a child table, such as its lead committee."""
    return df.filter(F.col("ord") == 0).select("expediente", column).dropna().distinct()


def build_endorsement_edges(signers: DataFrame) -> DataFrame:
    """Build an edge from each of a bill's co-signers (`src`) to its lead signer (`dst`)."""
    lead_signers = get_lead_entries(signers, "firmante").toDF("expediente", "dst")
    all_signers = signatures(signers).select(
        "expediente", F.col("firmante").alias("src")
    )
    return all_signers.join(lead_signers, "expediente").filter(
        F.col("src") != F.col("dst")
    )


def find_cosigner_pairs(signers: DataFrame, min_shared: int) -> DataFrame:
    """Find signer pairs sharing at least `min_shared` bills, with the bills' years as values."""
    return find_overlapping_pairs(
        signers, "firmante", "expediente", min_shared, value=key_year()
    )


def get_primary_blocs(signers: DataFrame) -> DataFrame:
    """Return each signer's most frequent `bloque` by bill count, or null if none is recorded."""
    blocs = (
        signers.select("firmante", "bloque", "expediente")
        .dropna(subset="firmante")
        .distinct()
    )
    order = [F.isnull("bloque"), F.desc("count"), "bloque"]
    return first_per_group(
        blocs.groupBy("firmante", "bloque").count(), ["firmante"], order
    ).drop("count")


def get_approved_bills(steps: DataFrame) -> DataFrame:
    """Return the keys of bills approved by a chamber, with `approved` set to true."""
    keys = steps.filter(F.col("movimiento") == APPROVAL).select("expediente").distinct()
    return keys.withColumn("approved", F.lit(True))
