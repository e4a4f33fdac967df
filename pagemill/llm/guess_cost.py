"""Estimate how hard a value is to guess, in bits (log2 of the number of guesses).

The attacker is assumed to combine dictionary words, dates, repeats and keyboard walks, and to fall
back to brute force where no pattern matches. The cost of a value is that of its minimum-cost
segmentation, found in linear time by dynamic programming (based on Wheeler, "zxcvbn: Low-Budget
Password Strength Estimation", USENIX Security 2016).
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise
from math import inf, log2
from operator import eq
from typing import NamedTuple

# Minimum and maximum dictionary word length, and the maximum length of a repeated unit.
MIN_WORD, MAX_WORD, MAX_UNIT = 3, 20, 32
# A word's *skeleton* is its normalised form, with uppercase and leetspeak characters replaced.
LEET_CHARS = string.ascii_uppercase + "4@3l1!05$7"
NORMALISED_CHARS = string.ascii_lowercase.replace("l", "i") + "aaeiiiosst"
# Cost of choosing one of the five segment kinds.
SEGMENT_BITS = log2(5)

# Words tried first regardless of the corpus: well-known passwords, then placeholder words.
COMMON_WORDS = """
    password secret admin test example changeme letmein welcome default login master root guest user
    iloveyou monkey dragon football baseball sunshine princess shadow hunter summer winter spring
    your here token key api access private insert enter replace change with sample dummy demo fake
    placeholder redacted hidden none null true false undefined string value required foo bar baz
""".split()

# US keyboard rows as (column of the first key, unshifted characters, shifted characters).
_KEYBOARD = (
    (0, "`1234567890-=", "~!@#$%^&*()_+"),
    (1, "qwertyuiop[]\\", "QWERTYUIOP{}|"),
    (1, "asdfghjkl;'", 'ASDFGHJKL:"'),
    (1, "zxcvbnm,./", "ZXCVBNM<>?"),
)
_ALPHABET = ((0, string.ascii_lowercase, string.ascii_uppercase),)
# (row, column) offsets. Rows are staggered to the right, so a key has six neighbours.
_NEIGHBOUR_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
# Cost of changing direction and of continuing straight, as three in four steps do.
TURN_BITS = log2(len(_NEIGHBOUR_OFFSETS))
STRAIGHT_BITS = log2(4 / 3)

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
_DAY_AND_MONTH = f"(?:{_DAY}[-./]?{_MONTH}|{_MONTH}[-./]?{_DAY})[-./]?"
# Search space size of each date pattern: years * days * separators * field orders.
_DATE_PATTERNS = {
    re.compile(f"(?=({_YEAR}))"): 200,
    re.compile(f"(?=({_YEAR}[-./]?{_MONTH}[-./]?{_DAY}))"): 200 * 366 * 4,
    re.compile(f"(?=({_DAY_AND_MONTH}{_YEAR}))"): 200 * 366 * 4 * 2,
    re.compile(f"(?=({_DAY_AND_MONTH}[0-9]{{2}}))"): 100 * 366 * 4 * 2,
}
_CHARACTER_CLASSES = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.punctuation + " ",
)
_OTHER_CLASS_SIZE = 100


class Segment(NamedTuple):
    """A span of a value and its guess cost in bits, excluding the cost of choosing its kind."""

    kind: str
    start: int
    end: int
    bits: float


@dataclass
class _Run:
    """A span in which every substring of `least` or more characters is a candidate segment.

    Which of two start positions is cheaper does not depend on the end position. `start` therefore
    tracks the best one so far, giving one candidate per end instead of one per (start, end) pair.
    """

    kind: str
    start: int
    end: int
    least: int
    bits: Callable[[int, int], float]

    def advance(self, end: int, costs: list[float]) -> Segment:
        """Advance to `end` and return the best segment, given the costs of all shorter prefixes."""
        starts = self.start, end - self.least
        self.start = min(starts, key=lambda start: costs[start] + self.bits(start, end))
        return Segment(self.kind, self.start, end, self.bits(self.start, end))


def _key_positions(rows: tuple) -> dict[str, tuple[int, int, int]]:
    """Map each character to its row, column and shift state."""
    return {
        character: (row, column, shift)
        for row, (first_column, *shift_levels) in enumerate(rows)
        for shift, characters in enumerate(shift_levels)
        for column, character in enumerate(characters, first_column)
    }


_LAYOUTS = (_key_positions(_KEYBOARD), _key_positions(_ALPHABET))
_SKELETON_TABLE = str.maketrans(LEET_CHARS, NORMALISED_CHARS)
_COMMON_WORD_BITS = {
    word.translate(_SKELETON_TABLE): log2(rank)
    for rank, word in enumerate(COMMON_WORDS, 1)
}


def find_min_cost_segments(value: str, word_bits: Mapping[str, float]) -> list[Segment]:
    """Return the segmentation that minimises `total_bits`.

    `word_bits` maps the skeletons of additional dictionary words to their costs. Repeats and walks
    can start and end anywhere, so they can be trimmed to fit an overlapping word. Ties are broken
    in favour of brute force.
    """
    matches_by_end = defaultdict(list)
    runs_by_first_end = defaultdict(list)
    for segment in match_words_and_dates(value, word_bits):
        matches_by_end[segment.end].append(segment)
    walks = (_match_keyboard_walks(value, layout) for layout in _LAYOUTS)
    for run in chain([_brute_force_run(value)], _match_repeats(value), *walks):
        runs_by_first_end[run.start + run.least].append(run)
    costs, best_by_end, active_runs = [0.0], [None], []
    for end in range(1, len(value) + 1):
        active_runs = [
            run for run in active_runs if run.end >= end
        ] + runs_by_first_end.pop(end, [])
        candidates = [
            run.advance(end, costs) for run in active_runs
        ] + matches_by_end.pop(end, [])
        best = min(candidates, key=lambda segment: costs[segment.start] + segment.bits)
        costs.append(costs[best.start] + best.bits + SEGMENT_BITS)
        best_by_end.append(best)
    segments, end = [], len(value)
    while end:
        segments.append(best_by_end[end])
        end = best_by_end[end].start
    return segments[::-1]


def total_bits(segments: list[Segment]) -> float:
    """Return the total cost of a segmentation in bits."""
    return sum(segment.bits + SEGMENT_BITS for segment in segments)


def character_bits(value: str) -> float:
    """Return the brute-force cost per character, based on the character classes in the value."""
    chars = set(value)
    alphabet_size = sum(
        len(char_class)
        for char_class in _CHARACTER_CLASSES
        if not chars.isdisjoint(char_class)
    )
    return log2(
        max(
            1,
            alphabet_size
            + _OTHER_CLASS_SIZE * bool(chars.difference(*_CHARACTER_CLASSES)),
        )
    )


def match_words_and_dates(
    value: str, word_bits: Mapping[str, float]
) -> Iterator[Segment]:
    """Find all dictionary words and dates in the value. Matches may overlap."""
    return chain(_match_words(value, word_bits), _match_dates(value))


def _match_words(value: str, word_bits: Mapping[str, float]) -> Iterator[Segment]:
    skeleton = value.translate(_SKELETON_TABLE)
    for start in range(len(value)):
        for end in range(start + MIN_WORD, min(start + MAX_WORD, len(value)) + 1):
            word = skeleton[start:end]
            if word in word_bits or word in _COMMON_WORD_BITS:
                bits = min(word_bits.get(word, inf), _COMMON_WORD_BITS.get(word, inf))
                yield Segment(
                    "word", start, end, bits + _variation_bits(value[start:end])
                )


def _variation_bits(word: str) -> int:
    """Return the extra cost of leetspeak substitutions and capitalisation.

    Each substitution costs one bit. Upper or title case costs one bit, and any other mixed case
    costs one bit per letter.
    """
    letters = "".join(filter(str.isalpha, word))
    is_upper_or_title = letters.isupper() or letters.istitle()
    case_bits = (
        0 if letters == letters.lower() else 1 if is_upper_or_title else len(letters)
    )
    return len(word) - len(letters) + case_bits


def _match_dates(value: str) -> Iterator[Segment]:
    for pattern, n_guesses in _DATE_PATTERNS.items():
        for match in pattern.finditer(value):
            yield Segment("date", *match.span(1), log2(n_guesses))


def _brute_force_run(value: str) -> _Run:
    bits_per_char = character_bits(value)
    return _Run(
        "brute_force",
        0,
        len(value),
        1,
        lambda start, end: bits_per_char * (end - start),
    )


def _match_repeats(value: str) -> Iterator[_Run]:
    """Yield runs that repeat the preceding unit, at the cost of choosing the unit and run lengths.

    The first occurrence of the unit is scored like any other text.
    """
    for period in range(1, min(MAX_UNIT, len(value) // 2) + 1):
        bits = log2(period * len(value))
        for start, end in _find_true_spans(map(eq, value, value[period:]), period):
            unit = value[start : start + period]
            # Skip units that are themselves periodic: the shorter period matches at a lower cost.
            if (unit + unit).find(unit, 1) == period:
                yield _Run(
                    "repeat",
                    start + period,
                    end + period,
                    period,
                    lambda *_, bits=bits: bits,
                )


def _match_keyboard_walks(value: str, layout: dict) -> Iterator[_Run]:
    """Yield runs of three or more adjacent keys, scored by first key, steps and shift changes."""
    steps = list(pairwise(map(layout.get, value)))
    directions = [a and b and (b[0] - a[0], b[1] - a[1]) for a, b in steps]
    shift_bits = [0, *accumulate(bool(a and b and a[2] != b[2]) for a, b in steps)]
    direction_bits = [
        0,
        *accumulate(
            STRAIGHT_BITS if a == b else TURN_BITS for a, b in pairwise(directions)
        ),
    ]
    initial_bits = log2(len(layout)) + TURN_BITS

    def score_walk(start: int, end: int) -> float:
        return (
            initial_bits
            + direction_bits[end - 2]
            - direction_bits[start]
            + shift_bits[end - 1]
            - shift_bits[start]
        )

    for start, end in _find_true_spans(
        map(_NEIGHBOUR_OFFSETS.__contains__, directions), 2
    ):
        yield _Run("walk", start, end + 1, 3, score_walk)


def _find_true_spans(
    flags: Iterator[bool], min_length: int
) -> Iterator[tuple[int, int]]:
    return (
        match.span() for match in re.finditer(b"\x01{%d,}" % min_length, bytes(flags))
    )
