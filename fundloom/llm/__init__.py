"""Text preprocessing for language-model training: extraction, filtering, deduplication and mixing.

Operators take and return DataFrames. A *documents* table has an integer `doc_id` and a `text` column.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
