"""Monitoring of monthly air traffic by route, on Spark."""

import sys

from pyspark import cloudpickle

from paxwatch.config import AlertRules, SourceInfo

# Pickle the few helpers that run in Python workers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["AlertRules", "SourceInfo"]
