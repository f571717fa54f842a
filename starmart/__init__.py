"""starmart: a sales star-schema warehouse built from Spark DataFrame operations.

The package stages operational sales feeds, cleanses them into Type 1
dimensions with stable surrogate keys, generates a calendar, loads order-line
facts incrementally, checks integrity and reports on the loaded star.

Layout:
    sources/    reading feeds, staging copies and partner text extracts
    functions/  column-level rules (cleansing, measures, calendar columns)
    operators/  reusable DataFrame operators (ordering, upsert, lookups, checks)
    plans/      the warehouse built from those operators: dimensions, fact,
                load jobs, reports and analytics
    streaming/  Structured Streaming variants of the loads
    runs        one callable per published job, taking (spark, source_dir)
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
