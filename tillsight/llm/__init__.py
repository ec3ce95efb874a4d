"""Prepares text corpora for training language models: extraction, filtering, deduplication, scoring and packing.

Documents are rows with an integer ``doc_id`` and a ``text``; pages have ``page_id``, ``url`` and ``html`` columns.
Operators that add columns overwrite existing columns of the same name and pass all others through.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
