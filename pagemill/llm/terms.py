"""Term extraction: maximal runs of allowed ASCII or any non-ASCII characters, with A-Z lower-cased."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pagemill.llm.arrays import (
    cut_bytes,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
)

LETTERS = string.ascii_lowercase
LETTERS_AND_DIGITS = LETTERS + string.digits


def split_terms(texts: pa.Array, alphabet: str = LETTERS_AND_DIGITS) -> pa.ListArray:
    """Split each non-null text into terms, using ASCII characters outside `alphabet` as delimiters."""
    is_term_byte = np.arange(256) >= 0x80
    is_term_byte[list(alphabet.encode())] = True
    data, text_offsets = flatten_bytes(
        pc.binary_join_element_wise(pc.ascii_lower(texts), "", " ")
    )
    term_mask = is_term_byte[data]
    boundaries = np.flatnonzero(np.diff(term_mask, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    terms = cut_bytes(data[term_mask], lengths_to_offsets(ends - starts)).view(
        pa.large_string()
    )
    return to_list_array(terms, np.searchsorted(starts, text_offsets))
