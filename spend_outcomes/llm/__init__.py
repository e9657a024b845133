"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless an operator
documents otherwise:

- Each input row produces one output row, and empty input produces an empty result.
- Other columns pass through, regardless of their names or null values. An input column with the
  same name as an output column is overwritten.
- Null text is treated as an empty string, and stays null in operators that rewrite text.
- Rows with the same ``doc_id`` and ``text`` count as one document and all receive its result.
- Documents are ordered by ``doc_id``, nulls last; a hash of the text breaks ties.
- Texts are processed in full, so task memory is proportional to the longest text.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
