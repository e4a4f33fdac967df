"""Operators that prepare a text corpus for training language models.

Each takes a `documents` DataFrame with `doc_id` and `text` columns and follows these rules:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
- Texts are processed in full, regardless of length.
- Rows with the same `doc_id` are treated as duplicates of one document.
- Empty input produces an empty result with the usual schema.
- Columns that an operator does not reference never affect it. Columns that it adds overwrite input
  columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
