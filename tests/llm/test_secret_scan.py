"""Tests for secret scanning and guess-cost estimation. All credentials here are fake."""

import hashlib
import random
import re
import string
import time
from functools import cache
from itertools import pairwise
from math import log2

import pytest
from pyspark.sql import functions as F

from pagemill.llm import guess_cost
from pagemill.llm.guess_cost import find_min_cost_segments, total_bits
from pagemill.llm.queries import secret_spans
from pagemill.llm.secret_scan import SecretScanner
from tests.llm.texts import EDGE_CASE_TEXTS, prose
from tests.support.rows import assert_same_rows

STRONG_PASSWORD = "vR7#kq9Zp2!mX"
CREDENTIAL_NAME_PATTERN = "[pP][aA][sS][sS][wW](?:[oO][rR])?[dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"
CREDENTIAL_NAME_PATTERN += "|[aA][pP][iI]_?[kK][eE][yY]"


def reference_pattern_spans(text):
    assignments = re.finditer(
        rf"""({CREDENTIAL_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text
    )
    spans = [(m.start(), 0, "assign", m.end()) for m in assignments if len(m[2]) >= 6]
    rules = [("access", "AKIA[A-Z0-9]+", 20), ("hex", "[0-9a-f]+", 24)]
    for order, (kind, pattern, min_length) in enumerate(rules, 1):
        matches = (m for m in re.finditer(pattern, text) if len(m[0]) >= min_length)
        spans += [(m.start(), order, kind, m.end()) for m in matches]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]


def segment_entropy_bits(value, start, end):
    """Yield a segment's cost in bits for brute force and each matching repeat or walk pattern."""
    segment = value[start:end]
    yield guess_cost.character_bits(value) * len(segment)
    for period in range(1, min(start, len(segment)) + 1):
        if segment == value[start - period : end - period]:
            yield log2(period * len(value))
    for layout in guess_cost._LAYOUTS:
        if len(segment) >= 3 and set(segment) <= layout.keys():
            key_pairs = list(pairwise(layout[character] for character in segment))
            offsets = [(b[0] - a[0], b[1] - a[1]) for a, b in key_pairs]
            if set(offsets) <= guess_cost._NEIGHBOUR_OFFSETS:
                n_straight = sum(a == b for a, b in pairwise(offsets))
                direction_bits = guess_cost.TURN_BITS * (len(offsets) - n_straight)
                direction_bits += guess_cost.STRAIGHT_BITS * n_straight
                yield log2(len(layout)) + direction_bits + sum(
                    a[2] != b[2] for a, b in key_pairs
                )


def min_entropy_bits(value, word_costs):
    """Return the minimum cost in bits over all segmentations and segment kinds."""
    matches = list(guess_cost.match_words_and_dates(value, word_costs))

    @cache
    def min_suffix_bits(start):
        ends = range(start + 1, len(value) + 1)
        candidates = [
            (end, bits)
            for end in ends
            for bits in segment_entropy_bits(value, start, end)
        ]
        candidates += [
            (segment.end, segment.bits) for segment in matches if segment.start == start
        ]
        totals = (
            guess_cost.SEGMENT_BITS + bits + min_suffix_bits(end)
            for end, bits in candidates
        )
        return min(totals, default=0)

    return min_suffix_bits(0)


def scan_credentials(documents, rows, **settings):
    spans = (
        SecretScanner(**settings)
        .find(documents)
        .filter("kind = 'credential'")
        .collect()
    )
    return sorted(
        (span.doc_id, dict(rows)[span.doc_id][span.start : span.end]) for span in spans
    )


def test_min_cost_segmentation_matches_exhaustive_search():
    rng = random.Random(1)
    word_costs = {"kata": 9.0, "atan": 4.0, "tana": 30.0}
    fragments = [
        "kata",
        "K4ta",
        "n",
        "na",
        "2019",
        "qwe",
        "aa",
        "abc",
        "#",
        "Z",
        "9",
        "é",
        "test",
    ]
    fragments += ["asdf", "rtYU", "ewq", "tttt", "nanan", "876"]
    for _ in range(1500):
        value = "".join(rng.choices(fragments, k=rng.randrange(9)))
        segments = find_min_cost_segments(value, word_costs)
        assert (
            "".join(value[segment.start : segment.end] for segment in segments) == value
        )
        assert total_bits(segments) == pytest.approx(
            min_entropy_bits(value, word_costs)
        ), value


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("P@ssw0rd1987", ["word", "date"]),
        ("dragon31.12.1999", ["word", "date"]),
        ("monkeymonkeymonkey", ["word", "repeat"]),
        ("zxcvfr43", ["walk"]),
        ("summer4567", ["word", "walk"]),
        ("accesssssssssssss", ["word", "repeat"]),
        ("poiuytest", ["walk", "word"]),
        ("abcdefghQWERTY", ["walk", "walk"]),
        ("xxxxxxxxxxxx", ["brute_force", "repeat"]),
        (f"admin{STRONG_PASSWORD}2024-02-29", ["word", "brute_force", "date"]),
    ],
)
def test_detects_each_segment_kind(value, kinds):
    assert [segment.kind for segment in find_min_cost_segments(value, {})] == kinds


def test_scores_long_values_without_truncation():
    start_time = time.process_time()
    assert total_bits(find_min_cost_segments("x" * 50_000, {})) < SecretScanner.min_bits
    assert total_bits(find_min_cost_segments("x" * 50_000 + STRONG_PASSWORD, {})) > 90
    assert time.process_time() - start_time < 10


def test_secret_spans_match_regex_reference(spark, make_documents, tmp_path):
    rng = random.Random(2)
    fragments = [
        "password",
        "PassWd",
        "ſecret",
        "to\u212aen",
        "TOKEN",
        "api_key",
        "apikey",
        "😀",
        "é",
    ]
    fragments += [
        *"\"' =:\n",
        " = ",
        "=",
        "AKIA",
        "AKIA" + "7" * 15,
        "0a1b2c3d4e5f",
        "abc",
        "12345",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=30)) for _ in range(500)),
    ]
    texts.append(prose(0, 400_000) + " token=abcdef")
    make_documents(list(enumerate(texts)) * 2).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = secret_spans(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in result) == list(range(len(texts)))
    for row in result:
        expected_spans = reference_pattern_spans(texts[row.doc_id] or "")
        counts = [
            sum(s.startswith(kind) for s in expected_spans)
            for kind in ("assign", "access", "hex")
        ]
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        spans = list(filter(None, row.spans.split(",")))
        assert [
            span for span in spans if not span.startswith("credential")
        ] == expected_spans
        assert spans == sorted(spans, key=lambda span: int(span.split(":")[1]))
    assert all(
        any(row[name] for row in result) for name in ("n_assign", "n_access", "n_hex")
    )


def test_flags_strong_values_but_not_weak_ones_in_every_context(make_documents):
    templates = [
        "😀 DB_PWD={}",
        '{{"passphrase": "{}"}}',
        "login --password {} -v",
        "My password is {} now",
        "<secret>{}</secret>",
        "postgres://ana:{}@db.example/x",
        "CREATE USER a IDENTIFIED BY '{}'",
        "Authorization: Bearer {}",
        "access-key := '{}'",
    ]
    non_secrets = [
        "changeme",
        "Password123",
        "xxxxxxxxxxxxxxxx",
        "qwertyuiop",
        "YOURAPIKEY",
        "Summer2024",
    ]
    non_secrets += ["${DB_HIDDEN_Z9}", "$QZX_VAULT_JW", "vault.fetch(jwq)"]
    rows = list(
        enumerate(
            template.format(value)
            for value in [STRONG_PASSWORD, *non_secrets]
            for template in templates
        )
    )
    rows += [
        (-1, f"compass: {STRONG_PASSWORD}, author = {STRONG_PASSWORD}"),
        (-2, prose(1)),
    ]
    assert scan_credentials(make_documents(rows), rows) == [
        (n, STRONG_PASSWORD) for n in range(len(templates))
    ]


def test_detects_random_passwords(make_documents):
    rng = random.Random(3)
    values = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=8))
        for _ in range(300)
    ]
    rows = [(n, f"{prose(n, 30)} pwd: {value}") for n, value in enumerate(values)]
    assert scan_credentials(make_documents(rows), rows) == list(enumerate(values))


def test_ignores_common_corpus_words_but_flags_duplicated_leaks(make_documents):
    rows = [(0, "pwd: Verl1chungö"), (1, "verlichungö kata " * 3)]
    rows += [(n, "pwd: jqvxzkwpfm") for n in range(2, 200)]
    leaks = [(n, "jqvxzkwpfm") for n in range(2, 200)]
    assert scan_credentials(make_documents(rows), rows) == leaks
    assert scan_credentials(make_documents(rows), rows, min_count=4) == [
        (0, "Verl1chungö"),
        *leaks,
    ]


def test_min_bits_threshold_is_inclusive(make_documents):
    rows = [(1, f"pwd={STRONG_PASSWORD}")]
    bits = total_bits(find_min_cost_segments(STRONG_PASSWORD, {}))
    assert scan_credentials(make_documents(rows), rows, min_bits=bits) == [
        (1, STRONG_PASSWORD)
    ]


def test_handles_empty_input_null_ids_and_conflicting_columns(make_documents):
    columns = ["doc_id", "kind", "start", "end", "bits", "segments"]
    empty_df = SecretScanner().find(make_documents([]))
    assert empty_df.columns == columns and empty_df.collect() == []
    conflicting_columns = dict.fromkeys([*columns[1:], "value", "word"], F.lit(0))
    spans = SecretScanner().find(
        make_documents([(None, f"pwd={STRONG_PASSWORD}")]).withColumns(
            conflicting_columns
        )
    )
    assert_same_rows(spans.drop("bits"), [(None, "credential", 4, 17, ["brute_force"])])
