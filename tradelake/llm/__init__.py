"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general ``DataFrame -> DataFrame``
interface; ``queries`` applies them to the tables of a folder.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions sent to executors carry their code, so executors need not have this package installed.
register_pickle_by_value(sys.modules[__name__])
