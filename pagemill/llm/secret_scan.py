"""Secret detection using known patterns and the estimated entropy of credential values.

A single scan of the texts extracts both kinds of candidate. Entropy is then estimated once per
distinct value. The attacker's dictionary is built from the corpus itself: substrings of each value
are joined to the word counts, so common words in any language score low and no broadcast is needed.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.llm import guess_cost
from pagemill.llm.batches import map_texts, make_text_udf, sanitise_text, expand_struct
from pagemill.llm.guess_cost import LEET_CHARS, MAX_WORD, MIN_WORD, NORMALISED_CHARS
from pagemill.llm.terms import LETTERS, split_terms
from pagemill.operators.joins import lookup
from pagemill.workspace import materialize, measure

ASSIGN, ACCESS, HEX, CREDENTIAL = KINDS = ("assign", "access", "hex", "credential")

# Patterns reported as secrets regardless of entropy: (regex, capture group, minimum group length).
_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_SECRET_PATTERNS = {
    ASSIGN: (re.compile(_ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 6),
    ACCESS: (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    HEX: (re.compile("[0-9a-f]{24,}"), 0, 24),
}

# Contexts in which credentials appear. The last matched group captures the value.
_KEY_NAME_PATTERN = (
    "pass(?:word|wd|phrase|code)|(?<![a-z])(?:pass|pwd|auth)|secret|token|credentials?"
    "|(?:api|access|private|secret)[_-]?key"
)
_VALUE_PATTERN = r"""(?:"([^"\n]++)"|'([^'\n]++)'|([^\s"'<>,;&=][^\s"'<>,;&]*+))"""
_CREDENTIAL_PATTERNS = (
    rf"""(?:{_KEY_NAME_PATTERN})["']?[ \t]*+(?::=|=>|[:=])[ \t]*+{_VALUE_PATTERN}""",
    rf"--(?:{_KEY_NAME_PATTERN}) ++{_VALUE_PATTERN}",
    rf"(?:pass(?:word|phrase|code) is:?|identified by(?= +['\"])) ++{_VALUE_PATTERN}",
    rf"""authorization["']?: *+["']?(?:bearer|basic|token) ++{_VALUE_PATTERN}""",
    rf"<(?:{_KEY_NAME_PATTERN})>([^<\n]++)</",
    r"://[^\s:/@]*+:([^\s/@]++)@",
)
_CREDENTIAL_RE = re.compile("|".join(_CREDENTIAL_PATTERNS), re.ASCII | re.IGNORECASE)
# Variables, template placeholders, calls and lookups reference a credential without exposing it.
_CODE_REFERENCE_RE = re.compile(
    r"\$[A-Z_]+\Z|[$#%{][{(]|[A-Za-z_][A-Za-z_.]*[(\[](?:[\w.]*[)\]])?\Z"
)
# Cheap prefilter: matches every text the patterns above can flag, and rejects nearly all others.
_PREFILTER_PATTERN = r"(?i:pass|pwd|auth|secret|token|credential|key|identified by)|://[^ /]*@|AKIA|[0-9a-f]{24}"

_FINDING_SCHEMA = "doc_id long, kind string, start long, end long, value string"
_WORD_COUNT_SCHEMA = "word string, n long"


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets, reporting a credential only if its estimated entropy is at least `min_bits`.

    The threshold filters out placeholders, defaults and prose. A dictionary word must occur at
    least `min_count` times outside credentials, so a leaked value cannot lower its own score.
    """

    min_bits: float = 28.0
    min_count: int = 3

    def find(self, documents: DataFrame) -> DataFrame:
        """Return one row per secret: `doc_id`, `kind`, `start`, `end`, `bits` and `segments`.

        Offsets are zero-based code points, and `end` is exclusive. Spans of different kinds may
        overlap. Only `credential` rows have `bits` and `segments`, the segment kinds of the
        minimum-cost segmentation. Null, empty and secret-free texts produce no rows. Spans are
        deduplicated, but duplicate input rows still contribute to the dictionary's word counts.
        """
        texts = documents.select(
            sanitise_text().alias("text"), F.col("doc_id").cast("long")
        )
        findings = materialize(map_texts(texts, _scan, _FINDING_SCHEMA))
        credentials = findings.filter(F.col("kind") == CREDENTIAL)
        dictionary = self._dictionary(texts.select("text"), credentials.select("value"))
        high_entropy = estimate_entropy(credentials, dictionary).filter(
            F.col("bits") >= self.min_bits
        )
        pattern_matches = findings.filter(F.col("kind") != CREDENTIAL)
        spans = pattern_matches.unionByName(
            lookup(credentials, high_entropy, "value"), allowMissingColumns=True
        )
        return spans.drop("value").distinct()

    def _dictionary(self, texts: DataFrame, values: DataFrame) -> DataFrame:
        """Return each normalised word with its cost in bits, `-log2` of its relative frequency."""
        corpus_counts = map_texts(texts, _count_words, _WORD_COUNT_SCHEMA)
        credential_counts = map_texts(values, _count_words, _WORD_COUNT_SCHEMA)
        counts = (
            corpus_counts.unionByName(credential_counts.withColumn("n", -F.col("n")))
            .groupBy(_normalize_lookalikes("word").alias("word"))
            .agg(F.sum("n").alias("n"))
        )
        words, metrics = measure(
            counts.filter(F.col("n") >= self.min_count), total=F.sum("n")
        )
        return words.select(
            "word", F.log2((metrics["total"] or 1) / F.col("n")).alias("bits")
        )


def estimate_entropy(values: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compute `bits` and `segments` for each distinct `value`, given the `bits` of each `word`."""
    distinct_values = materialize(values.select("value").dropna().distinct())
    keyed = distinct_values.withColumn("digest", F.unhex(F.sha2("value", 256)))
    lookahead = rf"(?=([a-z\x{{80}}-\x{{10FFFF}}]{{{MIN_WORD},{MAX_WORD}}}))."
    letter_runs = F.array_distinct(
        F.regexp_extract_all(_normalize_lookalikes("value"), F.lit(lookahead), 1)
    )
    substrings = (
        keyed.select("digest", F.explode(letter_runs).alias("letters"))
        .withColumn("size", F.explode(F.sequence(F.lit(MIN_WORD), F.length("letters"))))
        .select("digest", F.left("letters", "size").alias("word"))
    )
    word_bits = F.map_from_entries(F.collect_set(F.struct("word", "bits"))).alias(
        "words"
    )
    matched_words = (
        lookup(substrings, dictionary, "word").groupBy("digest").agg(word_bits)
    )
    entropy_udf = make_text_udf(
        _estimate_batch_entropy, "bits double, segments array<string>"
    )
    scored = expand_struct(
        keyed.join(matched_words, "digest", "left"), entropy_udf("value", "words")
    )
    return scored.select("value", "bits", "segments")


def _normalize_lookalikes(column: str) -> Column:
    return F.translate(column, LEET_CHARS, NORMALISED_CHARS)


def _scan(texts: pa.Array, doc_ids: pa.Array) -> list:
    is_candidate = pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    documents = zip(
        doc_ids.filter(is_candidate).to_pylist(), texts.filter(is_candidate).to_pylist()
    )
    findings = [
        (doc_id, *finding)
        for doc_id, text in documents
        for finding in _find_candidate_secrets(text)
    ]
    return list(zip(*findings)) or [[]] * len(_FINDING_SCHEMA.split(","))


def _find_candidate_secrets(text: str) -> Iterator[tuple]:
    for kind, (pattern, group, min_length) in _SECRET_PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[group]) >= min_length:
                yield kind, *match.span(), None
    for match in _CREDENTIAL_RE.finditer(text):
        if not _CODE_REFERENCE_RE.match(value := match[match.lastindex]):
            yield CREDENTIAL, *match.span(match.lastindex), value


def _count_words(texts: pa.Array) -> list[pa.Array]:
    counts = pc.value_counts(split_terms(texts, LETTERS).values)
    lengths = pc.utf8_length(counts.field("values"))
    in_range = pc.and_(
        pc.greater_equal(lengths, MIN_WORD), pc.less_equal(lengths, MAX_WORD)
    )
    return counts.filter(in_range).flatten()


def _estimate_batch_entropy(values: pa.Array, words: pa.Array) -> tuple[list, list]:
    segmentations = [
        guess_cost.find_min_cost_segments(value, dict(word_bits or ()))
        for value, word_bits in zip(values.to_pylist(), words.to_pylist())
    ]
    kinds = [[segment.kind for segment in segments] for segments in segmentations]
    return list(map(guess_cost.total_bits, segmentations)), kinds
