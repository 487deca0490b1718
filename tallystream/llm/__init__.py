"""Operators for preparing language-model training text: cleaning, filtering,
de-duplicating, mixing and packing documents, and exact vector search.

Tasks that run Python get this package's code by value, so executors need the
third-party libraries but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
