"""Make Python code that runs inside Spark tasks travel with the task.

Pandas UDFs and ``mapInPandas`` functions defined in this package are
serialised by value, so executors do not need the package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Serialise functions of ``module_name`` by value when sent to executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
