"""Preparing text for language-model training: quality, duplicates, leaks, licences, mixing, tokens.

Task code of this package is shipped to the workers by value, so they need not import it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
