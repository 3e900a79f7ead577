"""Operators that prepare a text corpus for training language models.

*Documents* are rows with ``doc_id`` and ``text``; *pages* have ``page_id``, ``url`` and ``html``.
All operators follow these conventions; their docstrings cover operator-specific behaviour:

- Null text is treated as an empty string. Text is always processed in full.
- A document is identified by its id and text. Rows that match on both are the same document and
  get the same result. A null id is a valid id and sorts first.
- Reports return one row per input row and only the report columns. Filters preserve the input
  columns, regardless of their names.
- Empty input produces an empty result with the usual schema.
- Results are independent of row order and partitioning.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
