"""Retail order-log analytics on Spark.

The raw order log lands as text, one folder per day. This package types it,
splits it into a star schema (three dimensions and one fact), rebuilds the daily
insight tables and answers the dashboard and analysis questions asked of it, all
as lazy DataFrame plans that Catalyst optimizes and executors run.

Subpackages:

* ``sources``   - reading the raw log and lookups, landing day folders, the
                  warehouse's table IO and catalog registration.
* ``functions`` - Column expressions: strict text typing, calendar helpers,
                  ages and age bands, order economics.
* ``operators`` - DataFrame -> DataFrame transformations: star schema, joins,
                  insight tables, dashboard queries, analyses, quality checks.
* ``plans``     - end-to-end jobs that read and write storage.
* ``streaming`` - Structured Streaming versions of the ingest and insight jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
