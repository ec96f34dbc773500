"""Operators that turn raw pages and documents into training data for language models.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` and ``text`` columns.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors only need its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
