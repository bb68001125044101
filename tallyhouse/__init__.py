"""A retail sales warehouse on PySpark: ingestion, data quality checks, reporting, streaming and forecasting."""

import sys

from pyspark import cloudpickle

from tallyhouse.model import SalesModel
from tallyhouse.session import build_session
from tallyhouse.sources.warehouse import Warehouse

__all__ = ["SalesModel", "Warehouse", "build_session"]

# Pickle this package by value so its code ships with each task and executors need only third-party packages.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
