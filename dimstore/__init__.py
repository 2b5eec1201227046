"""dimstore: a history-keeping sales warehouse built on Spark DataFrames.

The library turns flat, dirty nightly sales extracts into a dimensional
warehouse: ten dimensions that keep their full history (slowly changing
dimensions of type 2), a calendar, and a sales fact keyed by ``row_id``.
Every step is a DataFrame-in, DataFrame-out function so that Spark plans,
partitions and shuffles the work.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
