"""Signer activity and bloc membership queries. Names are matched exactly as stored."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill.functions.binding import compute_once
from pagemill.functions.keys import key_year
from pagemill.functions.labels import filing_date, stored_keywords
from pagemill.functions.names import edit_patterns, fold_name
from pagemill.operators.graphs import label_components
from pagemill.operators.joins import lookup
from pagemill.operators.ranking import top_n_per_group
from pagemill.operators.sequences import GroupOrder
from pagemill.operators.signatures import get_approved_bills, signatures
from pagemill.sources.tables import read_table, read_tables
from pagemill.workspace import materialize


def count_activity(signers: DataFrame, steps: DataFrame) -> DataFrame:
    """Count the bills signed, led, signed alone and approved for each signer and year."""
    bill_signatures = signatures(signers)
    bills = (
        bill_signatures.groupBy("expediente")
        .agg((F.count("leads") == 1).alias("alone"))
        .join(get_approved_bills(steps), "expediente", "left")
        .withColumn("anio", key_year())
    )
    return (
        lookup(bill_signatures, bills, "expediente")
        .groupBy("firmante", "anio")
        .agg(
            F.count("*").alias("n_bills"),
            F.count_if("leads").alias("n_led"),
            F.count_if("alone").alias("n_alone"),
            F.count_if("approved").alias("n_approved"),
        )
    )


def rank_keyword_signers(
    bills: DataFrame, signers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top signers for each keyword, ranked by bill count.

    `focus` is the fraction of the signer's bills that have the keyword.
    """
    bill_signatures = signatures(signers)
    bill_keywords = bills.select(
        "expediente", F.explode(stored_keywords()).alias("keyword")
    )
    counts = (
        bill_signatures.join(bill_keywords, "expediente")
        .groupBy("keyword", "firmante")
        .agg(F.count("*").alias("n_bills"))
    )
    totals = (
        bill_signatures.join(bills, "expediente", "left_semi")
        .groupBy("firmante")
        .count()
    )
    top_signers = top_n_per_group(
        counts, ["keyword"], [F.desc("n_bills"), "firmante"], top_n
    )
    focus = F.col("n_bills") / F.col("count")
    return top_signers.join(totals, "firmante").select(
        "keyword", "rank", "firmante", "n_bills", focus.alias("focus")
    )


def count_cooperation(signers: DataFrame) -> DataFrame:
    """Count co-signed bills and signatures by year, lead bloc and supporting bloc."""
    bloc_signers = signers.filter(F.isnotnull("bloque"))
    lead_blocs = (
        bloc_signers.filter(F.col("ord") == 0)
        .select("expediente", F.col("bloque").alias("lead_bloc"))
        .distinct()
        .withColumn("anio", key_year())
    )
    supporting_blocs = (
        bloc_signers.filter(F.col("ord") > 0)
        .groupBy("expediente", F.col("bloque").alias("supporting_bloc"))
        .agg(F.count_distinct("ord").alias("n_rows"))
    )
    pairs = (
        supporting_blocs.join(lead_blocs, "expediente")
        .groupBy("anio", "lead_bloc", "supporting_bloc")
        .agg(F.count("*").alias("n_bills"), F.sum("n_rows").alias("n_signatures"))
    )
    with_totals = lookup(
        pairs, lead_blocs.groupBy("anio", "lead_bloc").count(), "anio", "lead_bloc"
    )
    return with_totals.withColumn("share", F.col("n_bills") / F.col("count")).drop(
        "count"
    )


def build_bloc_history(bills: DataFrame, signers: DataFrame) -> DataFrame:
    """Infer each signer's bloc membership periods from the filing dates of the bills they signed."""
    filings = bills.select(
        "expediente", compute_once(filing_date()).alias("day")
    ).dropna()
    # No need to deduplicate: duplicates sort next to each other and the bill count is distinct.
    bloc_signers = signers.select("expediente", "ord", "firmante", "bloque").dropna()
    dated_signatures = bloc_signers.join(filings, "expediente")
    signature_order = GroupOrder(["firmante"], ["day", "expediente", "ord"])
    return (
        signature_order.spell_number(dated_signatures, "bloque", "spell_no")
        .groupBy("firmante", "spell_no", "bloque")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count_distinct("expediente").alias("n_bills"),
        )
    )


def cluster_names(signers: DataFrame) -> DataFrame:
    """Cluster spelling variants of signer names, using the one with the most bills as canonical.

    Two names match if they are within one edit after normalization (letters only, ignoring accents
    and case), and clusters are the connected components of those matches. To avoid pairwise
    comparison, all normalized names that share an edit pattern are linked to the smallest of them.
    """
    bill_signatures = signatures(signers)
    bill_counts = bill_signatures.groupBy("firmante").agg(F.count("*").alias("n_bills"))
    names = materialize(bill_counts.withColumn("folded", fold_name("firmante")))
    vertices = (
        names.filter(F.col("folded") != "")
        .select(F.col("folded").alias("src"))
        .distinct()
    )
    patterns = vertices.withColumn("pattern", F.explode(edit_patterns("src")))
    # Spark estimates the exploded patterns at the size of the names, so a join might broadcast them.
    # A window is safe: each pattern matches at most one name per letter of the alphabet, plus one
    # with that letter omitted.
    edges = patterns.withColumn("dst", F.min("src").over(Window.partitionBy("pattern")))
    # Names with no letters fall back to the raw value, which cannot collide with a normalized name.
    name_key = F.coalesce(F.nullif("folded", F.lit("")), "firmante")
    members = label_components(names.withColumn("folded", name_key), "folded", edges)
    clusters = members.groupBy("component").agg(
        F.min_by("firmante", F.struct(-F.col("n_bills"), "firmante")).alias(
            "main_name"
        ),
        F.count("*").alias("n_spellings"),
    )
    return lookup(members, clusters, "component").drop("component", "folded")


def signer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `count_activity` on the signers and steps in `data_dir`."""
    signers, steps = read_tables(spark, data_dir, "bill_signers", "bill_steps")
    return count_activity(signers, steps)


def top_signers_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `rank_keyword_signers` on the bills and signers in `data_dir`."""
    bills, signers = read_tables(spark, data_dir, "bills", "bill_signers")
    return rank_keyword_signers(bills, signers)


def bloc_cooperation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `count_cooperation` on the signers in `data_dir`."""
    return count_cooperation(read_table(spark, data_dir, "bill_signers"))


def signer_bloc_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_bloc_history` on the bills and signers in `data_dir`."""
    bills, signers = read_tables(spark, data_dir, "bills", "bill_signers")
    return build_bloc_history(bills, signers)


def signer_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `cluster_names` on the signers in `data_dir`."""
    return cluster_names(read_table(spark, data_dir, "bill_signers"))
