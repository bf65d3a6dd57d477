"""Corpus preparation for language-model training: quality, deduplication, decontamination, archives and encoding."""

import sys

from pyspark import cloudpickle

# Code travels with its tasks, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
