"""Text preprocessing for language model training: scanning, scoring, deduplication, tokenization and packing.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, it returns one row per input row, treats null text as empty, ignores all other columns regardless of
their names, and returns an empty result for empty input. The ``keep_*``, ``drop_*`` and ``strip_*`` variants
preserve the input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
