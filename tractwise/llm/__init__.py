"""Text preparation for language model training: filtering, deduplication, mixing, tokenization.

Unless documented otherwise, an operator takes a DataFrame with ``doc_id`` and ``text`` and returns
one row per document. See ``corpus`` for the definition of a document and edge case handling.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
