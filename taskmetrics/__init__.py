"""taskmetrics: a Spark-native todo/user ingestion and reporting engine.

The library turns a log of fetched todo records and snapshots of the users
collection into a cleaned, joined table and a family of completion reports.
Every stage is a DataFrame transformation, so the same code runs on a laptop
in ``local[*]`` mode and on a cluster reading very large landing logs.

Layout:

* ``functions``  column expressions (rounding rules, labels, JSON checks,
  global ordering, sized broadcast)
* ``sources``    the raw layers (landing log, user snapshots), JSON and CSV
  file formats, and the HTTP fetch
* ``operators``  cleaning, the many-to-one join, reports, the fetch retry
  policy and the raw-layer upsert
* ``plans``      the multi-step jobs that read and write layers
* ``streaming``  Structured Streaming versions of the raw layer and reports
* ``queries``    one function per named query, taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
