"""Spark jobs for rural crop-insurance market analysis.

The package turns landed policy rows into a typed, pseudonymised policy base, computes
market size, shares, leaders and concentration by year, region, crop and insurer,
geolocates policies against municipal boundaries and aggregates them over user grids.

Subpackages:
    functions  column expressions (text, numbers, dates, codes, geometry helpers)
    operators  reusable DataFrame operators (measures, competition, spatial join, quantiles)
    sources    readers and writers (Parquet tables, raw CSV, landed files, polygons)
    plans      the jobs, one function per output table, taking (spark, folder)
    streaming  incremental ingestion and summaries with Structured Streaming
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]



def _ship_with_tasks() -> None:
    """Send this package's Python code along with the tasks that use it.

    Polygon decoding, file-head detection and point encoding run in Python on the
    executors; pickling the package's functions by value lets those tasks run where the
    package is not installed.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
