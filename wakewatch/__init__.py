"""wakewatch: vessel-tracking (AIS) analytics on Apache Spark.

Position reports go in as DataFrames (batch or streaming); vessel behaviour events, composite alerts and
traffic summaries come out as DataFrames.  See README.md for the module map.
"""

__version__ = "0.1.0"


def _ship_code_by_value() -> None:
    """Send this package's functions to Python workers by value, so workers need not have it installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_by_value()
