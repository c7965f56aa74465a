"""tripyard: transport-data warehouse jobs on Spark DataFrames.

Three data sets are turned into cleaned detail tables, daily and hourly
summaries, rankings, data-quality results and dashboard-ready answers:

* airline flights (raw CSV text)       -> ``tripyard.plans.flights``
* city taxi trips (monthly Parquet)    -> ``tripyard.plans.taxi`` and ``tripyard.plans.quality``
* shared-bike trip messages (JSON)     -> ``tripyard.plans.bikes`` and ``tripyard.streaming``

Every transform is a ``DataFrame -> DataFrame`` function; reads and writes sit at
the edges in ``tripyard.sources``.  ``tripyard.jobs`` wires them into runnable
jobs that take a ``SparkSession`` and the folder holding the input tables.
"""

__version__ = "0.1.0"
