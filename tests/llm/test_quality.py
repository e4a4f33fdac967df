"""Tests for text metrics, quantile sketch accuracy and quality filtering."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pagemill.llm.quality import SIGNALS, QualityRules, add_text_metrics
from pagemill.llm.quantile_sketch import (
    RELATIVE_ERROR,
    merge,
    estimate_quantiles,
    build_sketch,
)
from pagemill.llm.queries import read_documents
from tests.llm.texts import EDGE_CASE_TEXTS, prose, split_words
from tests.support.rows import assert_same_rows

METRICS_SCHEMA = (
    "lang string, source string, n_words long, n_symbols long, base_failed boolean"
)


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def add_asterisks(text):
    return text.replace(" ", "* ")


def test_text_metrics_match_reference(make_documents):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "\n", "\r\n", "#\U0001f600 "]
    random_texts = ("".join(rng.choices(fragments, k=n)) for n in range(150))
    texts = [*EDGE_CASE_TEXTS, prose(1, 30_000) * 2, *random_texts]
    metrics_df = add_text_metrics(
        make_documents(enumerate(texts)).withColumn("N_Words", F.lit("x"))
    )
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    expected = [
        (n, *reference_quality_metrics(text or "")) for n, text in enumerate(texts)
    ]
    assert_same_rows(metrics_df.select("doc_id", *columns), expected)


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    rng = random.Random(2)
    values = sorted([0.0] * 100 + [rng.lognormvariate(0, 3) for _ in range(900)])
    rows = [("all", rng.randrange(7), x) for x in [*values, None]]
    df = spark.createDataFrame(rows, ["k", "part", "x"])
    merged_df = merge(build_sketch(df, ["k", "part"], "x"), ["k"])
    probabilities = {"low": 0.05, "median": 0.5, "high": 0.99}
    (estimates,) = estimate_quantiles(merged_df, ["k"], **probabilities).collect()
    assert estimates.n == len(values)
    for name, probability in probabilities.items():
        exact = values[math.ceil(probability * len(values)) - 1]
        assert estimates[name] == pytest.approx(exact, rel=RELATIVE_ERROR)


def test_thresholds_are_computed_per_source(make_documents):
    news = [(n, prose(n), "aa", "news") for n in range(90)]
    wiki = [(n, add_asterisks(prose(n)), "aa", None) for n in range(100, 140)]
    edge_cases = [
        (200, prose(200), "aa", "blog"),
        (201, prose(201), None, None),
        news[0],
    ]
    expected_failures = {
        (300, add_asterisks(prose(300)), "aa", "news"): ["symbols"],
        (301, add_asterisks(prose(301)), "aa", "blog"): ["symbols"],
        (302, prose(302).upper(), None, None): ["capitals"],
        (None, prose(303).replace("a ", "a").replace("i ", "i"), "aa", "news"): [
            "word_length"
        ],
        (304, "too short", "aa", "news"): [],
        (305, None, "aa", "news"): [],
    }
    documents = make_documents(
        [*news, *wiki, *edge_cases, *expected_failures]
    ).withColumn("kept", F.lit("x"))
    evaluated_df = QualityRules().judge(add_text_metrics(documents))
    rejected_df = evaluated_df.where("NOT kept").select("doc_id", "failed_rules")
    assert_same_rows(
        rejected_df, [(row[0], rules) for row, rules in expected_failures.items()]
    )
    retained_df = QualityRules().keep(documents).select("doc_id", "kept")
    assert_same_rows(retained_df, [(row[0], "x") for row in news + wiki + edge_cases])


def test_filtering_matches_exact_quartiles_within_sketch_error(spark):
    rng = random.Random(3)
    rules = QualityRules(signals=SIGNALS[:1], tolerance=3)
    symbol_counts = {
        source: sorted(int(scale * rng.lognormvariate(0, 0.6)) for _ in range(400))
        for source, scale in (("news", 100), ("wiki", 700))
    }
    rows = [
        ("aa", source, 1000, n, False)
        for source, counts in symbol_counts.items()
        for n in counts
    ]
    n_checked = Counter()
    for row in rules.judge(spark.createDataFrame(rows, METRICS_SCHEMA)).collect():
        q1 = symbol_counts[row.source][99]
        median = symbol_counts[row.source][199]
        threshold = median + rules.tolerance * (median - q1)
        if abs(row.n_symbols - threshold) > 8 * RELATIVE_ERROR * median:
            assert row.kept == (row.n_symbols < threshold)
            n_checked[row.kept] += 1
    assert n_checked[False] > 50 and n_checked.total() > 0.95 * len(rows)


def test_value_at_threshold_is_retained(spark):
    rows = [
        ("aa", "news", *counts, False)
        for counts in [(100, 0)] * 40 + [(200, 20), (200, 21)]
    ]
    evaluated_df = QualityRules(signals=SIGNALS[:1]).judge(
        spark.createDataFrame(rows, METRICS_SCHEMA)
    )
    assert_same_rows(evaluated_df.where("NOT kept").select("n_symbols"), [(21,)])


def test_empty_input_returns_no_rows(make_documents):
    assert QualityRules().keep(make_documents([])).collect() == []


def test_read_and_text_metrics_use_no_udfs_or_rdds(spark, samples, monkeypatch):
    rdd_guard = property(lambda df: pytest.fail("the RDD interface was used"))
    monkeypatch.setattr(type(spark.range(0)), "rdd", rdd_guard)
    metrics_df = add_text_metrics(read_documents(spark, f"{samples}/sf0.001"))
    plan = metrics_df._jdf.queryExecution().executedPlan().toString()
    assert "RoundRobinPartitioning" in plan and not re.search(
        "Python|Pandas|Arrow|RDD", plan
    )
