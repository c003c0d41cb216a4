"""Curve fitting, forecasting and comparison of time series."""

import sys

from pyspark import cloudpickle


def pickle_module_by_value(module_name: str) -> None:
    """Pickle a module's NumPy helpers by value so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
