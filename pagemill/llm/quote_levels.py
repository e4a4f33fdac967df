"""Parse messages that use email- or forum-style quoting.

A line's *level* is its number of leading `>` markers; level 0 is the message's own text. A
*passage* is a sentence or paragraph, normalised for case and line wrapping so that quotes still
match after being trimmed or re-wrapped.
"""

import re
from collections.abc import Set
from typing import NamedTuple

_LINE = re.compile(r"((?:[ \t]*+>)*+)([^\n]*\n?)")
_SENTENCE_END = re.compile(r"(?<=[.!?]) ")
# Matches the end of a quote attribution line in English, French, Spanish or German.
_ATTRIBUTION = re.compile(r"\b(?:wrote|writes|a écrit|escribió|schrieb\b.*)\s*:\Z")


class Passage(NamedTuple):
    """A passage's quote level and normalised text."""

    level: int
    words: str


class _Line(NamedTuple):
    text: str
    level: int
    words: str
    # True for attributions and blank quoted lines, which have no content and are removed with the quote.
    frames_quote: bool


class Message:
    """A message parsed into an ordered list of `passages`."""

    def __init__(self, text: str):
        self.passages: list[Passage] = []
        self._lines = _read_lines(text)
        self._spans: list[range] = []
        buffer, level = [], 0

        def flush_passage() -> None:
            if buffer:
                self.passages.append(Passage(level, " ".join(buffer)))
                buffer.clear()

        for line in self._lines:
            if line.level != level or not line.words:
                flush_passage()
            level, start_idx = line.level, len(self.passages)
            sentences = _SENTENCE_END.split(line.words) if line.words else ()
            for sentence in sentences:
                buffer.append(sentence)
                if sentence[-1] in ".!?":
                    flush_passage()
            self._spans.append(range(start_idx, start_idx + len(sentences)))
        flush_passage()

    def without_quotes(self, unlinked: Set[int] = frozenset()) -> str:
        """Return the text with quoted lines removed, except those overlapping an `unlinked` passage.

        Attributions and blank quoted lines are kept or removed along with the next quoted line, or
        with the previous one if none follows.
        """
        drop_flags = [
            (
                None
                if line.frames_quote
                else bool(line.level) and unlinked.isdisjoint(span)
            )
            for line, span in zip(self._lines, self._spans, strict=True)
        ]
        for indices in (range(len(drop_flags) - 1, -1, -1), range(len(drop_flags))):
            fill_value = None
            for i in indices:
                line = self._lines[i]
                if drop_flags[i] is None:
                    drop_flags[i] = fill_value
                elif line.words:
                    fill_value = drop_flags[i] if line.level else None
        remaining_text = "".join(
            line.text
            for line, should_drop in zip(self._lines, drop_flags)
            if not should_drop
        )
        return remaining_text.strip("\r\n") if any(drop_flags) else remaining_text


def _read_lines(text: str) -> list[_Line]:
    lines, next_level = [], 0
    for prefix, content in reversed(_LINE.findall(text)[:-1]):
        level = prefix.count(">")
        words = " ".join(content.casefold().split())
        if level < next_level and words.endswith(":") and _ATTRIBUTION.search(words):
            lines.append(_Line(prefix + content, level, "", True))
        else:
            lines.append(_Line(prefix + content, level, words, level > 0 and not words))
        next_level = level if words else max(level, next_level)
    return lines[::-1]
