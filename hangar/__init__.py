"""hangar: a Spark-native warehouse and KPI engine for airline fleet operations.

The package reads raw flight legs, maintenance slots and post-flight reports,
repairs and filters them by three business rules, builds a dimensional
warehouse (four dimensions, three facts and a reject log) and computes fleet
utilization, availability, punctuality and report-rate KPIs, either from the
warehouse or straight from the sources.

Layout:

* ``hangar.functions``  column expressions (time differences, exact rounding, calendar keys)
* ``hangar.sources``    readers with declared schemas for files and JDBC tables
* ``hangar.operators``  DataFrame -> DataFrame building blocks (cleaning, intervals, checks)
* ``hangar.plans``      the warehouse build, KPI queries, roll-ups and analytics
* ``hangar.streaming``  Structured Streaming versions of the incremental jobs
* ``hangar.jobs``       one ``(spark, source_dir)`` entry point per named job
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
