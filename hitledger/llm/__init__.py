"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- ``doc_id`` may be null or duplicated. Each input row produces its own result.
- Empty input produces empty output.
- Operators named ``with_...`` add columns, overwriting input columns of the same name. Other
  operators ignore any extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
