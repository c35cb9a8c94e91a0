"""Spark jobs that turn hospital records into cohorts, training sets, risk models and evaluations.

* ``functions``: column expressions.
* ``operators``: reusable DataFrame transformations.
* ``models``: model training and inference.
* ``sources``: reading inputs and writing results.
* ``plans`` and ``streaming``: end-to-end jobs, each taking a SparkSession and a data directory.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
