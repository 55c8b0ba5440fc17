"""Text preprocessing for LLM training: filtering, deduplication, mixing and packing.

The rest of the library does not depend on this package. Its operators take and return DataFrames;
``reelmart.llm.jobs`` applies them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that the library need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
