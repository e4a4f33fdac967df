"""Fuzzy matching of words against a lexicon.

Each word has a bit-parallel Levenshtein automaton (Wu and Manber, 1992). Only states near the
diagonal can be active, so five bits per row suffice for any word length. Automata traverse the
lexicon's trie in batches, pruning branches with no term within the allowed edit distance. Little
can be pruned near the root, so words with a common prefix share those steps.
"""

import string
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pagemill.llm.arrays import (
    code_points,
    cut_bytes,
    flatten_bytes,
    run_offsets,
    ragged_indices,
)

# A term ending in this marker is a stem, which is matched against word prefixes.
STEM_MARK = "*"
MAX_EDITS = 2
NO_MATCH = MAX_EDITS + 1

# Minimum term lengths that allow one and two edits, respectively.
_EDIT_LENGTH_THRESHOLDS = (4, 8)
_BAND_WIDTH = 2 * MAX_EDITS + 1
# Terms ending at or before this depth must match exactly, so only a word's prefix matters there.
_SHARED_DEPTH = _EDIT_LENGTH_THRESHOLDS[0] - 1
# Maximum number of automata advanced per batch, to bound memory use.
_WALKS_AT_ONCE = 1 << 15
_STRIP_CHARS = string.punctuation.replace("$", "").replace("@", "") + "“”„«»‘’¿¡…"
# Maps leetspeak digits and symbols to the letters they resemble.
_LEET_TABLE = np.frombuffer(bytes.maketrans(b"013457$@", b"oieastsa"), np.uint8)


def normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase words, strip surrounding punctuation and replace leetspeak with letters."""
    stripped = pc.utf8_ltrim(
        pc.utf8_rtrim(pc.utf8_lower(words), _STRIP_CHARS + "$@"), _STRIP_CHARS
    )
    data, offsets = flatten_bytes(stripped)
    return cut_bytes(_LEET_TABLE[data], offsets).cast(pa.string())


class _Walks(NamedTuple):
    """A batch of automata at one trie depth, each with a word, a node and a column of `states`.

    Bit j of row e is set if the word's first `depth + j - MAX_EDITS` letters are within e edits of
    the path to the node.
    """

    depth: int
    word: np.ndarray
    node: np.ndarray
    states: np.ndarray

    def take(self, indices: np.ndarray) -> "_Walks":
        """Return the automata at the given indices."""
        return _Walks(
            self.depth, *(values.take(indices, axis=-1) for values in self[1:])
        )


class Lexicon:
    """A trie of `terms`, with nodes numbered breadth-first so that siblings are contiguous."""

    def __init__(self, terms: Iterable[str]):
        self.terms = sorted(
            set(terms), key=lambda term: (-len(term.removesuffix(STEM_MARK)), term)
        )
        spellings = [term.removesuffix(STEM_MARK) for term in self.terms]
        if not all(spellings):
            raise ValueError("a term must have a letter")
        prefixes = {
            spelling[:end] for spelling in spellings for end in range(len(spelling) + 1)
        }
        prefixes = sorted(prefixes | {""}, key=lambda prefix: (len(prefix), prefix))
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = [prefix_to_node[prefix[:-1]] for prefix in prefixes[1:]]
        self._first_child = 1 + np.searchsorted(parents, np.arange(len(prefixes) + 1))
        self._letter = np.array(
            [0, *(ord(prefix[-1]) for prefix in prefixes[1:])], np.uint32
        )
        # Maximum edit distance per term. The extra last entry is a sentinel for "no term".
        max_edits = np.searchsorted(
            _EDIT_LENGTH_THRESHOLDS, list(map(len, spellings)), side="right"
        )
        self._allowed = np.append(max_edits, -1)
        self._whole_at, self._stem_at = np.full((2, len(prefixes)), len(self.terms))
        self._allowed_from = np.zeros(len(prefixes), np.uint8)
        for term_id, (term, spelling) in enumerate(
            zip(self.terms, spellings, strict=True)
        ):
            path = [prefix_to_node[spelling[:end]] for end in range(len(spelling) + 1)]
            (self._whole_at if term == spelling else self._stem_at)[path[-1]] = term_id
            self._allowed_from[path] = np.maximum(
                self._allowed_from[path], max_edits[term_id]
            )

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's edit distance to its closest match (or NO_MATCH) and that term's id.

        Edits may occur at any position. Ties are broken by longest term, then lexicographically.
        """
        codepoints, offsets = code_points(words.to_pylist())
        letters = np.pad(codepoints, (MAX_EDITS, _BAND_WIDTH))
        lengths = np.diff(offsets)
        prefixes = pc.utf8_slice_codeunits(words, 0, _SHARED_DEPTH + MAX_EDITS)
        group_ids = prefixes.dictionary_encode().indices.to_numpy()
        members = np.argsort(group_ids)
        bounds = run_offsets(group_ids[members])
        representatives = members[bounds[:-1]]
        group_sizes = np.diff(bounds)
        group_best, word_best = np.full((2, len(words)), NO_MATCH * len(self._allowed))

        root_states = np.uint8(
            [[((2 << edits) - 1) << MAX_EDITS] for edits in range(NO_MATCH)]
        )
        states = root_states & _bits_up_to(lengths[representatives] + MAX_EDITS)
        stack = _batch_walks(
            _Walks(0, representatives, np.zeros_like(representatives), states)
        )
        while stack:
            walks = self._descend(stack.pop(), letters, offsets)
            self._accept(
                walks,
                lengths,
                group_best if walks.depth <= _SHARED_DEPTH else word_best,
            )
            if walks.depth == _SHARED_DEPTH:
                group = group_ids[walks.word]
                walk, position = ragged_indices(group_sizes[group])
                walks = walks.take(walk)._replace(
                    word=members[bounds[group[walk]] + position]
                )
            stack += _batch_walks(walks)
        return np.divmod(
            np.minimum(word_best, group_best[representatives[group_ids]]),
            len(self._allowed),
        )

    def _descend(
        self, walks: _Walks, letters: np.ndarray, offsets: np.ndarray
    ) -> _Walks:
        """Advance each automaton to every child node, pruning those that can no longer match."""
        first, band = self._first_child[walks.node], offsets[walks.word] + walks.depth
        word_mask = _bits_up_to(offsets[walks.word + 1] - band + MAX_EDITS - 1)
        parent, child = ragged_indices(self._first_child[walks.node + 1] - first)
        node, states, band = (
            first[parent] + child,
            walks.states.take(parent, axis=1),
            band[parent],
        )
        letter = self._letter[node]
        match_mask = sum(
            (letters[bit:][band] == letter).view(np.uint8) << bit
            for bit in range(_BAND_WIDTH)
        )
        next_states = states & match_mask
        for edits in range(MAX_EDITS):
            substitution = states[edits]
            deletion = states[edits] >> 1
            insertion = next_states[edits] << 1
            next_states[edits + 1] |= substitution | deletion | insertion
        next_states &= word_mask[parent]
        active = np.flatnonzero(
            (next_states == 0).sum(axis=0, dtype=np.uint8) <= self._allowed_from[node]
        )
        return _Walks(walks.depth + 1, walks.word[parent], node, next_states).take(
            active
        )

    def _accept(self, walks: _Walks, lengths: np.ndarray, best: np.ndarray) -> None:
        """Update each word's `best` match in place from the terms ending at the current nodes."""
        for node_to_term in (self._whole_at, self._stem_at):
            terminal = walks.take(
                np.flatnonzero(node_to_term[walks.node] < len(self.terms))
            )
            states = terminal.states
            term = node_to_term[terminal.node]
            if node_to_term is self._whole_at:
                states &= ~_bits_up_to(
                    lengths[terminal.word] - walks.depth + MAX_EDITS - 1
                )
            edits = np.count_nonzero(states == 0, axis=0)
            is_match = edits <= self._allowed[term]
            np.minimum.at(
                best,
                terminal.word[is_match],
                (edits * len(self._allowed) + term)[is_match],
            )


def _batch_walks(walks: _Walks) -> list[_Walks]:
    indices = np.arange(len(walks.word))
    return [
        walks.take(indices[i : i + _WALKS_AT_ONCE]) for i in indices[::_WALKS_AT_ONCE]
    ]


def _bits_up_to(last_bit: np.ndarray) -> np.ndarray:
    """Return masks with bits 0 to `last_bit` inclusive set, clipped to the band width."""
    return (np.uint8(1) << np.clip(last_bit + 1, 0, _BAND_WIDTH).astype(np.uint8)) - 1
