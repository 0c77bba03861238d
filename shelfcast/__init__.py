"""shelfcast: demand, promotion and pricing analytics for store-level sales on Spark.

The library is a set of ``DataFrame -> DataFrame`` functions grouped by job:

* ``sources``    read the raw tables with declared schemas and manage saved tables;
* ``functions``  column expressions shared by the jobs (flag parsing, calendar, rounding, text);
* ``operators``  cleaning, enrichment, features, forecasting, promotion response, pricing, reports;
* ``plans``      the staged jobs that chain operators and save their results;
* ``streaming``  incremental versions of the cleaning and aggregation jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
