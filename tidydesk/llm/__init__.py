"""Training data preparation for language models: extract, filter, deduplicate, mix, search and tokenise text.

Nothing else in the library depends on this package. Its operators share these conventions:

* Columns that an operator does not reference pass through unchanged. Output columns overwrite
  input columns of the same name.
* Null text is treated as an empty string.
* Intermediate results are checkpointed to ``spark.checkpoint.dir``, so operators that need them
  trigger Spark jobs eagerly when called.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
