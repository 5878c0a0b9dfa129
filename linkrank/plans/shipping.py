"""Ship Python code to executors that do not have the library installed."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def pickle_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so that executors do not need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
