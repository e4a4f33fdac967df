"""Predict a bill's probability of approval from features available at filing time."""

import json

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions.keys import key_origin, key_year
from pagemill.learning import UNLIMITED_ITERATIONS
from pagemill.operators.signatures import get_approved_bills, get_lead_entries
from pagemill.sources.tables import read_tables
from pagemill.workspace import measure

_FEATURE_COLUMNS = ["origin", "tipo", "comision", "bloque", "log_signers", "log_blocs"]


def build_filing_features(
    bills: DataFrame, signers: DataFrame, referrals: DataFrame
) -> DataFrame:
    """Return each bill's origin, type, lead committee and bloc, and log signer and bloc counts."""
    support = signers.groupBy("expediente").agg(
        F.log1p(F.count_distinct("firmante")).alias("log_signers"),
        F.log1p(F.count_distinct("bloque")).alias("log_blocs"),
    )
    return (
        bills.select("expediente", "tipo", key_origin().alias("origin"))
        .join(support, "expediente", "left")
        .join(get_lead_entries(signers, "bloque"), "expediente", "left")
        .join(get_lead_entries(referrals, "comision"), "expediente", "left")
        .fillna(0.0)
    )


def predict_approval(
    bills: DataFrame,
    signers: DataFrame,
    referrals: DataFrame,
    steps: DataFrame,
    from_year: int = 2019,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Return the approval probability and outcome to date of each bill from `from_year` onward.

    Fits an L2-regularised logistic regression on earlier bills, converging to within `tolerance`.
    """
    labelled = (
        build_filing_features(bills, signers, referrals)
        .join(get_approved_bills(steps), "expediente", "left")
        .fillna(False)
        .withColumn("is_earlier", key_year() < from_year)
    )
    label = F.col("approved").cast("double")
    bills, metrics = measure(labelled, rate=F.avg(F.when(F.col("is_earlier"), label)))
    hasher = FeatureHasher(
        numFeatures=4096, inputCols=_FEATURE_COLUMNS, outputCol="features"
    )
    train_df, test_df = (
        hasher.transform(bills.filter(condition))
        for condition in ("is_earlier", "!is_earlier")
    )
    if metrics["rate"] in (None, 0.0, 1.0):
        baseline = F.lit(0.5 if metrics["rate"] is None else metrics["rate"])
        return test_df.select("expediente", "approved", baseline.alias("probability"))

    estimator = LogisticRegression(
        regParam=0.002,
        standardization=False,
        maxIter=UNLIMITED_ITERATIONS,
        tol=tolerance,
    )
    model = estimator.fit(train_df.withColumn("label", label))
    return test_df.select(
        "expediente", "approved", _predict_probability(model).alias("probability")
    )


def approval_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `predict_approval` on the bills, signers, referrals and steps in `data_dir`."""
    bills, signers, referrals, steps = read_tables(
        spark, data_dir, "bills", "bill_signers", "bill_referrals", "bill_steps"
    )
    return predict_approval(bills, signers, referrals, steps)


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Build a column expression that scores the sparse `features` vector with the model.

    `model.transform` would serialise the training summary, and with it the session, for every task,
    which fails in a session that has observed metrics.
    """
    weights = F.from_json(
        F.lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    features = F.unwrap_udt("features")
    terms = F.zip_with(
        features["indices"], features["values"], lambda i, x: weights[i] * x
    )
    margin = F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)
    return 1 / (1 + F.exp(-margin))
