"""Text corpus preprocessing for language model training.

Every operator takes and returns DataFrames. Operators that add columns overwrite any input column
with the same name and leave the others unchanged. Null text is treated as an empty string, and
empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
