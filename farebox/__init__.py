"""farebox: taxi-trip analytics on Apache Spark.

Landed trip files are loaded into a raw table, modelled as a star schema
(a trip fact with date, zone, payment, rate-code and vendor dimensions),
summarised into nine analytical marts and validated with declarative data
checks. Every step is a DataFrame function, so Catalyst plans the work and
the same code runs on a laptop or a large cluster.

Layers:

* ``functions``  column expressions (time parsing, exact rounding, labels)
* ``sources``    readers and writers for landed files, lookups and listings
* ``operators``  reusable relational building blocks (ids, joins, merges)
* ``plans``      the models: staging, dimensions, fact, marts, checks
* ``streaming``  Structured Streaming jobs over landed files
* ``jobs``       entry points taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
