"""Operators that prepare a text corpus for training a language model: filters, deduplication and tokenizers.

Nothing else in paywheel depends on this subpackage. ``queries`` applies each operator to a directory of tables.

All operators take their input column names as parameters and ignore other columns. Added columns overwrite input
columns of the same name, and an empty input produces an empty result with the normal output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so paywheel does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
