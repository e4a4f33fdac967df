"""Legislative procedure metrics: bill progress and durations across committees and chambers."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagemill.functions import labels
from pagemill.functions.binding import compute_once
from pagemill.functions.keys import key_year
from pagemill.functions.labels import filing_date, label
from pagemill.functions.text import parse_date
from pagemill.functions.times import month_start
from pagemill.operators.sequences import GroupOrder
from pagemill.sources.tables import read_table, read_tables
from pagemill.vocabulary import (
    APPROVAL,
    TERMINAL_STEPS,
    LOWER_CHAMBER,
    REPORT,
    UPPER_CHAMBER,
)
from pagemill.workspace import materialize, measure


def track_backlog(
    bills: DataFrame, referrals: DataFrame, steps: DataFrame
) -> DataFrame:
    """Count opened, closed and pending bills per committee and month.

    A bill opens when it is filed and closes when it is first reported, archived or withdrawn.
    """
    intervals = _with_first_step(
        _select_with_filing_date(bills), steps, *TERMINAL_STEPS
    ).dropna(subset="filed_on")
    events = (
        intervals.join(_distinct_referrals(referrals), "expediente")
        .unpivot("comision", ["filed_on", "reached_on"], "event", "day")
        .dropna(subset="day")
    )
    is_filing = F.col("event") == "filed_on"
    monthly_counts = events.groupBy("comision", month_start("day").alias("month")).agg(
        F.count_if(is_filing).alias("n_opened"),
        F.count_if(~is_filing).alias("n_closed"),
    )
    cumulative_window = Window.partitionBy("comision").orderBy("month")
    n_pending = F.sum(F.col("n_opened") - F.col("n_closed")).over(cumulative_window)
    return monthly_counts.withColumn("n_pending", n_pending)


def compute_passage_funnel(bills: DataFrame, steps: DataFrame) -> DataFrame:
    """Count bills per stage, filing to enactment, by year and type with median days to approval."""
    is_approval = F.col("movimiento") == APPROVAL
    milestones = (
        steps.filter(F.col("movimiento").isin(REPORT, APPROVAL))
        .groupBy("expediente")
        .agg(
            F.bool_or(~is_approval).alias("reported"),
            F.bool_or(is_approval).alias("approved"),
            F.bool_or(is_approval & (F.col("camara") == LOWER_CHAMBER)).alias(
                "by_lower"
            ),
            F.bool_or(is_approval & (F.col("camara") == UPPER_CHAMBER)).alias(
                "by_upper"
            ),
        )
    )
    filings = _select_with_filing_date(
        bills, key_year().alias("anio"), "tipo", label(labels.LAW).alias("ley")
    )
    return (
        _with_first_step(filings, steps, APPROVAL)
        .join(milestones, "expediente", "left")
        .groupBy("anio", "tipo")
        .agg(
            F.count("*").alias("n_filed"),
            F.count_if("reported").alias("n_reported"),
            F.count_if("approved").alias("n_approved"),
            F.count_if(F.col("by_lower") & F.col("by_upper")).alias("n_both_chambers"),
            F.count("ley").alias("n_laws"),
            # The exact median keeps one counter per distinct number of days, not one per bill.
            F.median(F.datediff("reached_on", "filed_on")).alias("median_days"),
        )
    )


def count_transitions(steps: DataFrame) -> DataFrame:
    """Compute count, share and mean days per step transition; a last step has a null `to_step`."""
    dated_steps = steps.select(
        "expediente",
        "ord",
        "movimiento",
        compute_once(parse_date("fecha")).alias("day"),
    )
    step_order = GroupOrder(["expediente"], ["day", "ord"])
    transitions = step_order.following(
        dated_steps.dropna().distinct(), F.struct("movimiento", "day"), "next"
    )
    counts = transitions.groupBy(
        F.col("movimiento").alias("from_step"),
        F.col("next.movimiento").alias("to_step"),
    ).agg(
        F.count("*").alias("n"), F.avg(F.datediff("next.day", "day")).alias("mean_days")
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy("from_step"))
    return counts.select("from_step", "to_step", "n", share.alias("share"), "mean_days")


def estimate_survival(bills: DataFrame, steps: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of days from filing to report, per bill type.

    A bill with no report is right-censored on the date it was stored.
    """
    observations = _select_with_filing_date(
        bills.dropna(subset="tipo"), "tipo", F.to_date("stored_at").alias("seen_on")
    )
    duration_days = F.datediff(F.coalesce("reached_on", "seen_on"), "filed_on")
    per_day = (
        _with_first_step(
            observations.filter(F.col("filed_on") <= F.col("seen_on")), steps, REPORT
        )
        .groupBy("tipo", duration_days.alias("days"))
        .agg(F.count("*").alias("n_ending"), F.count("reached_on").alias("n_reported"))
    )
    type_window = Window.partitionBy("tipo")
    n_at_risk = F.sum("n_ending").over(type_window.orderBy(F.desc("days")))
    conditional_survival = 1 - F.col("n_reported") / F.col("n_at_risk")
    return (
        per_day.select("tipo", "days", n_at_risk.alias("n_at_risk"), "n_reported")
        .filter(F.col("n_reported") > 0)
        .withColumn(
            "survival",
            F.product(conditional_survival).over(type_window.orderBy("days")),
        )
    )


def estimate_report_delays(
    bills: DataFrame, referrals: DataFrame, steps: DataFrame
) -> DataFrame:
    """Estimate p50, p90 and p99 days from filing to report per committee (0.1% rank error)."""
    reported_bills = _with_first_step(
        _select_with_filing_date(bills), steps, REPORT
    ).dropna(subset="reached_on")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    delay = F.datediff("reached_on", "filed_on")
    summary = (
        reported_bills.join(_distinct_referrals(referrals), "expediente")
        .groupBy("comision")
        .agg(
            F.count("*").alias("n_bills"),
            F.percentile_approx(delay, list(quantiles.values()), 1000).alias("days"),
        )
    )
    quantile_columns = (
        F.col("days")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return summary.select("comision", "n_bills", *quantile_columns)


def mine_committee_sets(referrals: DataFrame, support_divisor: int = 1000) -> DataFrame:
    """Find committee sets that share at least two bills and have support >= 1 / `support_divisor`.

    `lift` is the ratio of a set's support to the support expected if referrals were independent.
    """
    valid_referrals = referrals.dropna(subset="comision")
    per_bill = valid_referrals.groupBy("expediente").agg(
        F.collect_set("comision").alias("items")
    )
    baskets, metrics = measure(per_bill.select("items"), bills=F.count("*"))
    n_bills = max(metrics["bills"], 1)
    min_count = max(2, math.ceil(n_bills / support_divisor))
    # Subtract 0.5 from the count so floating-point error cannot raise the threshold.
    fp_growth = FPGrowth(minSupport=min(1.0, (min_count - 0.5) / n_bills))
    itemsets = materialize(fp_growth.fit(baskets).freqItemsets).filter(
        F.col("freq") >= min_count
    )

    item_support = itemsets.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("comision"), (F.col("freq") / n_bills).alias("share")
    )
    members = itemsets.filter(F.size("items") > 1).select(
        F.sort_array("items").alias("committees"),
        F.col("freq").alias("n_bills"),
        F.explode("items").alias("comision"),
    )
    lift = F.col("n_bills") / n_bills / F.product("share")
    with_support = members.join(item_support, "comision")
    return with_support.groupBy("committees", "n_bills").agg(lift.alias("lift"))


def committee_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `track_backlog` on the bills, referrals and steps in `data_dir`."""
    bills, referrals, steps = read_tables(
        spark, data_dir, "bills", "bill_referrals", "bill_steps"
    )
    return track_backlog(bills, referrals, steps)


def passage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `compute_passage_funnel` on the bills and steps in `data_dir`."""
    bills, steps = read_tables(spark, data_dir, "bills", "bill_steps")
    return compute_passage_funnel(bills, steps)


def step_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `count_transitions` on the steps in `data_dir`."""
    return count_transitions(read_table(spark, data_dir, "bill_steps"))


def time_to_report_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `estimate_survival` on the bills and steps in `data_dir`."""
    bills, steps = read_tables(spark, data_dir, "bills", "bill_steps")
    return estimate_survival(bills, steps)


def approx_report_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `estimate_report_delays` on the bills, referrals and steps in `data_dir`."""
    bills, referrals, steps = read_tables(
        spark, data_dir, "bills", "bill_referrals", "bill_steps"
    )
    return estimate_report_delays(bills, referrals, steps)


def frequent_committee_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `mine_committee_sets` on the referrals in `data_dir`."""
    return mine_committee_sets(read_table(spark, data_dir, "bill_referrals"))


def _select_with_filing_date(bills: DataFrame, *columns: Column | str) -> DataFrame:
    return bills.select(
        "expediente", *columns, compute_once(filing_date()).alias("filed_on")
    )


def _distinct_referrals(referrals: DataFrame) -> DataFrame:
    return referrals.select("expediente", "comision").dropna().distinct()


def _with_first_step(
    filings: DataFrame, steps: DataFrame, *step_types: str
) -> DataFrame:
    """Add `reached_on`: the date of the earliest step in `step_types` on or after filing."""
    # Dates are deduplicated per bill before the shuffle, so the date range bounds each set's size.
    step_dates = (
        steps.filter(F.col("movimiento").isin(*step_types))
        .groupBy("expediente")
        .agg(F.collect_set(parse_date("fecha")).alias("_days"))
    )
    first_date = F.array_min(F.filter("_days", lambda day: day >= F.col("filed_on")))
    return (
        filings.join(step_dates, "expediente", "left")
        .withColumn("reached_on", first_date)
        .drop("_days")
    )
