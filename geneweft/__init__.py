"""Spark jobs that relate genes, diseases, drugs and adverse reactions."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few NumPy helpers used in tasks are serialized with the job
# and the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
