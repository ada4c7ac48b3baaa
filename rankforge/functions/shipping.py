"""Shipping Python code to the executors.

Functions that run inside tasks (Arrow folds, grouped pandas functions) are
serialized together with their module's code, so executors need no installed
copy of this package and always run the same version as the driver.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_by_value(module: ModuleType) -> None:
    """Serialize functions and classes of ``module`` by value in tasks."""
    cloudpickle.register_pickle_by_value(module)
