"""Text preprocessing for language model training: extraction, filtering, deduplication, formatting and packing.

All operators follow the same conventions. They select only their required columns, so extra input columns cannot
cause name collisions. Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD. Rows with a
null ID are dropped because results cannot reference them. Empty input produces empty output. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need its dependencies installed but not the library itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
