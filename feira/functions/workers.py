"""Making Python code that runs on Spark's Python workers self-contained."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle functions of ``module_name`` by value when they are sent to Python workers.

    Workers then need only numpy, pandas and pyarrow, not this package on their
    path, so Arrow-batched steps run on executors that never installed it.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
