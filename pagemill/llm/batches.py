"""Run NumPy kernels over texts in slices of bounded size.

Kernels use many times their input size in memory, so Spark's Arrow batches are split further by
byte size. A text that exceeds the slice size is never split; it produces an oversized slice.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagemill.llm.arrays import flatten_bytes, run_offsets

SLICE_BYTES = 2 << 20

# Takes one Arrow array per input column, the texts first, and returns one array per output column.
Kernel = Callable[..., Sequence]


def sanitise_text(column: str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def make_text_udf(kernel: Kernel, schema_ddl: str) -> Callable[..., Column]:
    """Wrap `kernel` in a UDF that maps a text and any extra columns to a `schema_ddl` struct."""
    return_type = StructType.fromDDL(schema_ddl)
    schema = to_arrow_schema(return_type)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for result in _run_in_slices(kernel, batch.flatten(), schema):
                yield result.to_struct_array()

    # Mark as nondeterministic so Spark does not re-evaluate the UDF for every filter on its result.
    udf = F.arrow_udf(run, return_type).asNondeterministic()
    return lambda *columns: udf(F.struct(*columns))


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that is longer than any in `df`, so it cannot collide."""
    return "_" * (1 + max(map(len, df.columns)))


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the struct's fields as top-level columns, overwriting any with the same names."""
    temp_col = temp_column_name(df)
    with_struct = df.withColumn(temp_col, struct)
    names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {name: F.col(temp_col)[name] for name in names}
    ).drop(temp_col)


def map_texts(df: DataFrame, kernel: Kernel, schema_ddl: str) -> DataFrame:
    """Flat-map `df` to `schema_ddl` rows using `kernel`. The first column must be non-null text."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _run_in_slices(kernel, batch.columns, schema)

    return df.mapInArrow(run, schema_ddl)


def iter_text_slices(columns: list[pa.Array]) -> Iterator[tuple[pa.Array, ...]]:
    """Yield row slices of `columns`, each with about `SLICE_BYTES` of text in the first column."""
    _, offsets = flatten_bytes(columns[0])
    for start, end in pairwise(run_offsets(offsets[:-1] // SLICE_BYTES)):
        texts, *other_columns = (column[start:end] for column in columns)
        yield texts.cast(pa.string()), *other_columns


def _run_in_slices(
    kernel: Kernel, columns: list[pa.Array], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for arrays in iter_text_slices(columns):
        yield pa.record_batch(list(kernel(*arrays)), schema=schema)
