"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text``. Unless its
docstring says otherwise:

* It returns one output row per input row, so duplicates are preserved and empty input produces
  empty output.
* Other columns pass through, regardless of their names or values. An input column with the same
  name as an output column is overwritten.
* Null text is treated as an empty string, and texts are never truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
