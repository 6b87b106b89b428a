"""Corpus preprocessing for language model training: deduplication, scans, language ID and packing.

Operators take a DataFrame with `doc_id` and `text` columns. Unless documented otherwise, they read only
those, so extra input columns never collide with internal ones. Null text is treated as an empty string,
and an empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
