"""Text preprocessing for language model training: filtering, deduplication, mixing, formatting and encoding.

The rest of the library does not depend on this package. `queries` applies each operator to its
table with the default settings.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
