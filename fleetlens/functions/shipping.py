"""Make Python code used inside Spark tasks available to the workers.

Pandas UDFs and stateful processors are pickled on the driver.  Modules
registered here are pickled by value, so workers do not need the package
installed; a cluster deployment can still ship it with ``--py-files``.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions and classes of ``module_name`` by value."""
    module = sys.modules[module_name]
    cloudpickle.register_pickle_by_value(module)
