"""Operators that turn a table of documents into training data for language models.

Each takes a DataFrame with an integer `doc_id` and a `text` column. Other columns are ignored
regardless of name, and the `drop_*` filters pass them through unchanged. Null text is treated as
empty, and text is never truncated on read.

This package's NumPy kernels are pickled by value and shipped with each task, so it does not need
to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
