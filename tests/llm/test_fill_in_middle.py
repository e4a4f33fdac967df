"""Test fill-in-the-middle against a Python slicing reference and check that it round-trips."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from pagemill.llm.fill_in_middle import FillInMiddle
from tests.llm.texts import EDGE_CASE_TEXTS, prose
from tests.support.rows import assert_same_rows

UNIT_PATTERNS = {
    "token": r"[A-Za-z]+|[^A-Za-z]",
    "character": r"(?s).",
    "line": r"[^\n]*\n|[^\n]+",
}
ADDED_COLUMNS = ["n_units", "form", "prefix_chars", "middle_chars", "output"]


def reference_fill_in_middle(doc_id, text, unit, seed):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[unit], text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in (0, 8, 16, 24)]
    if doc_id is None or not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if draws[3] % 100 < 20:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    near_sentinels = [
        "".join(rng.choices("<>PSM@[`{é\n😀", k=rng.randrange(9))) for _ in range(600)
    ]
    texts = [
        *EDGE_CASE_TEXTS * 4,
        *near_sentinels,
        *map(prose, range(40)),
        prose(0, 400_000),
        "a <M> b",
    ]
    return [*enumerate(texts, -20), *[(10**18, "repeated row")] * 2, (None, "no id")]


@pytest.mark.parametrize(
    ("unit", "seed"), [("token", 1), ("character", 2), ("line", 3)]
)
def test_matches_reference_and_round_trips(make_documents, rows, unit, seed):
    fim = FillInMiddle(unit, seed)
    result = fim.transform(make_documents(rows)).select(
        "doc_id", *ADDED_COLUMNS, fim.restore()
    )
    expected = [
        (n, *reference_fill_in_middle(n, text, unit, seed), text or "")
        for n, text in rows
    ]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert_same_rows(result, expected)


def test_supports_custom_sentinels_and_rates(make_documents):
    fim = FillInMiddle("token", 5, 100, 100, "<|pre|>", "<|suf|>", "<|mid|>")
    result = fim.transform(
        make_documents([(n, f"<P> {prose(n, 5)}") for n in range(50)])
    )
    for row in result.withColumn("restored", fim.restore()).collect():
        assert row.output.startswith("<|suf|>") and row.restored == row.text


@pytest.mark.parametrize("marks", [("", "b"), ("a", "a"), ("##", "b"), ("xy", "yz")])
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        FillInMiddle("token", 1, 90, 20, *marks)


def test_handles_empty_input_column_collisions_and_invalid_utf8(make_documents):
    assert (
        FillInMiddle().transform(make_documents([])).select(ADDED_COLUMNS).collect()
        == []
    )
    malformed = make_documents([(3, "")]).withColumn(
        "text", F.expr("CAST(X'61FF62' AS string)")
    )
    result = FillInMiddle().transform(
        malformed.withColumns(dict.fromkeys(ADDED_COLUMNS, F.lit(True)))
    )
    assert result.columns == [*malformed.columns, *ADDED_COLUMNS]
    assert_same_rows(
        result.select(ADDED_COLUMNS),
        [reference_fill_in_middle(3, "a\ufffdb", "token", 1)],
    )


def test_does_not_shuffle(make_documents):
    result = FillInMiddle().transform(make_documents([(1, "text")]))
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
