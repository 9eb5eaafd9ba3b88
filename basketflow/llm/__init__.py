"""Corpus preparation for language-model training: extraction, filtering, deduplication, mixing.

Each module holds one operator with a general DataFrame interface; ``queries``
applies them to the corpus tables.  Nothing else in the library imports this
subpackage.
"""

import sys

from pyspark import cloudpickle

# Ship these modules' code with each task, so that executors need numpy and
# pyarrow but not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
