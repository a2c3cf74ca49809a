"""Veracity: a Spark-native engine for ingesting, cleaning, analysing and scoring news articles.

Label convention everywhere: 0 is fake, 1 is real; every probability is P(real).
"""

import sys

from pyspark import cloudpickle as _cloudpickle

# Python helpers that run on executors (pandas UDFs, mapInPandas) are shipped by value, so a
# cluster runs them without this package being installed on every worker.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])
