"""Preparing text corpora for language-model training: filters, classifiers,
near-duplicate removal, tokenised output, packing and archives."""

import sys

from pyspark import cloudpickle

# Ship this package's functions with each job, so that executors run them
# without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
