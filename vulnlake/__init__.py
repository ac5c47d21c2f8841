"""Security analytics on Spark: advisory feeds, code corpora, scanners and their models.

From the lowest layer up: `functions` provides column expressions, `operators` and `ml` transform
DataFrames and train models, `sources` handles I/O, and `plans` and `streaming` define the jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Arrow UDFs by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
