"""LLM training data preparation: extraction, filtering, deduplication, mixing and tokenization.

Unless documented otherwise, all operators follow these conventions:

* Each input row produces one output row, and empty input produces an empty result.
* Other columns pass through. An input column with the same name as a result column is overwritten.
* Null text is treated as an empty string.
* Rows with the same id and text are treated as one document and all receive its result. Documents
  are ordered by id, nulls last, with a hash of the text as the tiebreaker.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
