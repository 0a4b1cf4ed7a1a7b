"""Foreign-exchange rates, carry and returns on Spark, stored in a Parquet data lake."""

import sys

from pyspark import cloudpickle

from tenorlake.runtime import get_session
from tenorlake.sources.lake import Lake, Table, upsert
from tenorlake.sources.readers import read_carry, read_forward, read_spot

__all__ = [
    "Lake",
    "Table",
    "get_session",
    "read_carry",
    "read_forward",
    "read_spot",
    "upsert",
]

# Pickle by value so the NumPy helpers used in tasks are serialized with them and executors do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
