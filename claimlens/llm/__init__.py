"""Text preprocessing for LLM training: cleaning, filtering, deduplication and encoding.

*Documents* are a DataFrame with a long ``doc_id`` and a string ``text``, both nullable. Rows with
the same ID and text are treated as one document and get the same result. Operators that return
their input columns pass extra columns through and overwrite any whose name matches an output
column. Offsets are zero-based code point positions, and end offsets are exclusive.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
