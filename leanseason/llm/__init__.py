"""Text corpus preparation for language model training: filtering, deduplication, mixing, tokenisation and search.

*Documents* are DataFrames with an integer ``doc_id`` column and a ``text`` column. Every row is a document, even if
its id is null or duplicated. Operators that pass input columns through overwrite any that share a name with an output
column; other operators ignore extra columns. *Token ids* are binary values holding little-endian unsigned 32-bit
integers, which can be read with ``numpy.frombuffer(ids, "<u4")``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
