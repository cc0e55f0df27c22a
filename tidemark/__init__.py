"""tidemark: keyed, change-aware staging loads of landed JSON feeds on Spark.

Landed API pages and their JSON records go in; typed, hashed, keyed staging
tables come out, built with DataFrame operations that partition and shuffle on
the cluster.  Sub-packages:

* ``functions``  column expressions: JSON member text, date parsing, numeric
  conversion and the three row-hash recipes.
* ``sources``    landed tables, landed JSON files, HTTP pages and message topics.
* ``operators``  DataFrame -> DataFrame steps: fetch checks, folding, change
  filtering, per-key version history, merging.
* ``plans``      the seven load specifications, the loads themselves and the
  reports built on them.
* ``sinks``      atomic publishing of table versions.
* ``streaming``  Structured Streaming jobs over message topics.
"""

__version__ = "0.1.0"
