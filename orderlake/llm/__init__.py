"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents or pages; ``queries``
applies them to stored tables.  Work inside a task is vectorised with numpy on
Arrow batches, and Spark deals out, shuffles and joins everything else.
"""

import sys

from pyspark import cloudpickle

# Executors need not have this package installed: its functions travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
