"""Pickling support that lets task code run on executors where this package is not installed."""

import sys

from pyspark import cloudpickle


def pickle_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so its functions and classes ship with each task that uses them."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
