"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless documented
otherwise, they return one row per input row, treat null text as empty, pass a null `doc_id`
through, ignore all other columns, and return an empty DataFrame for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
