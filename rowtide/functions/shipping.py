"""Serialize task functions by value so they run on executors that don't have this package installed."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(*module_names: str) -> None:
    """Register modules to be pickled by value instead of by reference, so their code is sent with each task."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
