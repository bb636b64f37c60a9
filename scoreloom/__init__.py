"""Rating prediction on Spark: features, embeddings, cold-start folds and boosted trees."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side helpers by value, so this package doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
