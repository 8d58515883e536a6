"""Spark-native analytics for road-crash records.

The package cleans, profiles and joins crash and person tables, places each
crash in a zone with a point-in-polygon join, derives severity and calendar
features, samples and splits modelling rows, trains severity classifiers with
Spark MLlib, computes the tables behind a hotspot map, and keeps a crash table
current from a change feed, in batch and with Structured Streaming.

Everything is a plain ``DataFrame -> DataFrame`` function; sub-packages:

* ``sources``   - declared schemas and readers, CSV round trip
* ``functions`` - column expressions (parsing, labels, calendar, geometry, hashing)
* ``operators`` - relational building blocks (filters, joins, sampling, models, ...)
* ``plans``     - the end-to-end jobs, each a function of ``(spark, data_dir)``
* ``streaming`` - Structured Streaming jobs over the change feed
"""

__version__ = "0.1.0"
