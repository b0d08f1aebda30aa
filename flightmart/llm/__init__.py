"""Text preprocessing for language-model training: filtering, deduplication, mixing and sharding.

The operators take *documents*: any DataFrame with an integer ``doc_id`` and a ``text`` column. They
share the following contract; operator-specific behaviour is described in each docstring.

- Null text is treated as empty, and long texts are never truncated.
- Every row is a document, even if its id is null or duplicated.
- Other columns may have any name and contain nulls. Operators that add columns preserve all
  input columns, except that a new column replaces an existing one with the same name.
- Empty input produces an empty result with the usual schema.
- Results are independent of partitioning and row order.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
