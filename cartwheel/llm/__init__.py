"""LLM training data preparation: extract, filter, deduplicate, scrub, encode and pack.

Nothing else in the library depends on this package. See `README.md` in this directory for a guide.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
