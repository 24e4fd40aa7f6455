"""Kitroom: a football player registry on Spark.

It loads and validates rosters, assigns shirt numbers and reports on signings. Each layer builds
on the previous ones:

* ``functions``: column expressions.
* ``operators``: DataFrame transformations.
* ``sources``: tables, input files and the persisted registry.
* ``plans`` and ``streaming``: end-to-end batch and streaming jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
