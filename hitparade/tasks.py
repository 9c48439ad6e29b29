"""Make Python code that runs inside Spark tasks available to the executors.

Functions handed to ``mapInArrow`` / ``applyInPandas`` are pickled on the
driver. Modules registered here are pickled by value, so executors do not need
this package installed to run them.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
