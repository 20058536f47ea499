"""Prepare text for language model training: filter, deduplicate, mix, format and pack it.

Nothing else in the library depends on this package. Its code is pickled by value, so executors
only need NumPy, PyArrow, regex, tokenizers and xxhash installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
