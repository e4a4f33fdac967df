"""Fill-in-the-middle (FIM): move a span of each text to its end so that a model learns to infill.

The split points and format are derived from a hash of the seed and the document id, so task retries
produce the same rows. Texts are split and concatenated in batches with Arrow kernels. No shuffle is
required.
"""

from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.llm.arrays import (
    cut_bytes,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
)
from pagemill.llm.batches import make_text_udf, sanitise_text, expand_struct

# Output formats, named after the order of prefix, suffix and middle.
PLAIN, PSM, SPM = "plain", "psm", "spm"
# Splits fall on unit boundaries. A token is a run of ASCII letters, or any other single character.
UNITS = ("token", "character", "line")

_OUTPUT_SCHEMA = (
    "n_units long, form string, prefix_chars long, middle_chars long, output string"
)


@dataclass(frozen=True)
class FillInMiddle:
    """Applies FIM to `percent` of the texts, using the SPM format for `spm_percent` of those."""

    unit: str = "token"
    seed: int = 1
    percent: int = 90
    spm_percent: int = 20
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self):
        if self.unit not in UNITS:
            raise ValueError(f"unit must be one of {', '.join(UNITS)}")
        if not _are_sentinels_unambiguous(self._marks):
            raise ValueError(
                "a mark must not be empty, and must not overlap itself or another"
            )

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add `n_units`, `form`, `prefix_chars`, `middle_chars` and the rearranged `output`.

        Both split points can fall on any unit boundary, including either end, so any part may be
        empty. A text stays `plain`, with null lengths, if it is empty or null, contains a sentinel,
        or has a null `doc_id`. All rows are kept, and duplicate rows produce identical output.
        """
        digest = F.sha2(
            F.concat(F.lit(f"{self.seed}:"), F.col("doc_id").cast("string")), 256
        )
        *split_hashes, sample_hash, form_hash = (
            F.conv(F.substring(digest, 1 + 8 * n, 8), 16, 10).cast("long")
            for n in range(4)
        )
        fim_form = F.when(form_hash % 100 < self.spm_percent, SPM).otherwise(PSM)
        form = F.when(sample_hash % 100 < self.percent, fim_form).otherwise(PLAIN)
        rearrange_udf = make_text_udf(self._rearrange, _OUTPUT_SCHEMA)
        return expand_struct(
            documents,
            rearrange_udf(sanitise_text(), form, *map(F.zeroifnull, split_hashes)),
        )

    def restore(self, output_col: str = "output", form_col: str = "form") -> Column:
        """Reconstruct the original text from the output of `transform`."""
        second_sentinel = F.when(F.col(form_col) == PSM, self.suffix_mark).otherwise(
            self.prefix_mark
        )
        first_sentinel = F.when(F.col(form_col) == PSM, self.prefix_mark).otherwise(
            self.suffix_mark
        )

        def split_part(text: Column, sentinel: Column, part_number: int) -> Column:
            return F.split_part(text, sentinel, F.lit(part_number))

        context, middle = (
            split_part(F.col(output_col), F.lit(self.middle_mark), n) for n in (1, 2)
        )
        first, second = (
            split_part(split_part(context, first_sentinel, 2), second_sentinel, n)
            for n in (1, 2)
        )
        return (
            F.when(F.col(form_col) == PSM, F.concat(first, middle, second))
            .when(F.col(form_col) == SPM, F.concat(second, middle, first))
            .otherwise(F.col(output_col))
        )

    @property
    def _marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark

    def _rearrange(
        self, texts: pa.Array, sampled_form: pa.Array, *split_hashes: pa.Array
    ) -> tuple:
        units = split_units(texts, self.unit)
        n_units = pc.list_value_length(units).cast(pa.int64())
        split_points = [
            _remainder(split_hash, pc.add(n_units, 1)) for split_hash in split_hashes
        ]
        low = pc.min_element_wise(*split_points)
        high = pc.max_element_wise(*split_points)
        prefix, middle, suffix = _parts(units, low, high)

        is_plain = pc.or_(pc.equal(sampled_form, PLAIN), pc.equal(n_units, 0))
        for sentinel in self._marks:
            is_plain = pc.or_(is_plain, pc.match_substring(texts, sentinel))
        marked_prefix = pc.binary_join_element_wise(self.prefix_mark, prefix, "")
        marked_suffix = pc.binary_join_element_wise(self.suffix_mark, suffix, "")
        suffix_first = pc.equal(sampled_form, SPM)
        first = pc.if_else(suffix_first, marked_suffix, marked_prefix)
        second = pc.if_else(suffix_first, marked_prefix, marked_suffix)
        output = pc.binary_join_element_wise(
            first, second, self.middle_mark, middle, ""
        )
        return (
            n_units,
            pc.if_else(is_plain, PLAIN, sampled_form),
            pc.if_else(is_plain, None, pc.utf8_length(prefix)),
            pc.if_else(is_plain, None, pc.utf8_length(middle)),
            pc.if_else(is_plain, texts, output),
        )


def split_units(texts: pa.Array, unit: str) -> pa.ListArray:
    """Split each non-null text into units by building new offsets over the existing byte buffer."""
    data, text_offsets = flatten_bytes(texts)
    is_unit_start = np.zeros(len(data) + 1, bool)
    if unit == "line":
        is_unit_start[1:] = data == ord("\n")
    else:
        is_unit_start[:-1] = data >> 6 != 0b10
    if unit == "token":
        lower_case = data | 0x20
        is_letter = (lower_case >= ord("a")) & (lower_case <= ord("z"))
        is_unit_start[1:-1] &= ~(is_letter[1:] & is_letter[:-1])
    is_unit_start[text_offsets] = True
    unit_offsets = np.flatnonzero(is_unit_start)
    units = cut_bytes(data, unit_offsets).view(pa.large_string()).cast(pa.string())
    return to_list_array(units, np.searchsorted(unit_offsets, text_offsets))


def _parts(units: pa.ListArray, low: pa.Array, high: pa.Array) -> list[pa.Array]:
    """Split each row into prefix, middle and suffix at the unit indices `low` and `high`."""
    flat_units = pc.list_flatten(units)
    row_indices = pc.list_parent_indices(units)
    positions = pc.subtract(np.arange(len(flat_units)), units.offsets.take(row_indices))
    is_after_split = (
        pc.greater_equal(positions, split.take(row_indices)).cast(pa.int8())
        for split in (low, high)
    )
    part_ids, parts = pc.add(*is_after_split), []
    for part_id, (start, end) in enumerate(
        pairwise([0, low, high, pc.list_value_length(units)])
    ):
        part_units = flat_units.filter(
            pc.equal(part_ids, pa.scalar(part_id, pa.int8()))
        )
        parts.append(
            pc.binary_join(
                to_list_array(part_units, lengths_to_offsets(pc.subtract(end, start))),
                "",
            )
        )
    return parts


def _remainder(values: pa.Array, divisors: pa.Array) -> pa.Array:
    return pc.subtract(values, pc.multiply(pc.divide(values, divisors), divisors))


def _are_sentinels_unambiguous(sentinels: tuple[str, ...]) -> bool:
    """Check that concatenating sentinels and sentinel-free text cannot form a spurious sentinel."""
    pairs = list(product(sentinels, repeat=2))
    has_overlap = any(
        a.endswith(b[:size]) for a, b in pairs for size in range(1, len(b))
    )
    return not has_overlap and sum(a in b for a, b in pairs) == len(sentinels)
