"""Text preprocessing for language-model training: extraction, filtering, deduplication, mixing and sharding.

Documents are rows with ``doc_id`` (bigint) and ``text`` columns. Operators that return their input
rows preserve all other columns, regardless of name. The exception is a documented output column,
which overwrites any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and pyarrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
