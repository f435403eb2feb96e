"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Null text
is treated as empty, and text is never truncated. Extra columns may have any name: reports ignore
them and filters pass them through unchanged. Each operator documents how it handles null and
duplicate IDs. Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
