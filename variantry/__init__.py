"""Analysis of controlled experiments on Apache Spark, from raw CSV files to recommendations."""

import sys

from pyspark import cloudpickle

from variantry.settings import AnalysisSettings

__all__ = ["AnalysisSettings"]

# Pickle the few Python helpers by value so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
