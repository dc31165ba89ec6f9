"""Prepare a text corpus for language model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame with `doc_id` (an integer) and `text`. Those that score or compare
documents ignore all other columns, regardless of name; those that filter or rewrite documents pass the
other columns through. Null text is treated as empty, and empty input produces an empty result.

Words, n-grams, lines and texts are compared by 64-bit hashes of their full content.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
