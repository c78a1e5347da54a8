"""Text preprocessing for language model training: cleaning, deduplication, mixing and encoding.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless
documented otherwise:

- null text is treated as empty, and text is never truncated;
- null and duplicate ids are passed through like any other id;
- empty input produces an empty result with the usual schema;
- extra columns may have any name. Reports drop them, filters preserve them, and operators that
  add columns overwrite existing columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
