"""hotgrid: weekly grid-cell incident analytics on Spark.

The package turns raw, geolocated incident reports into a weekly grid of
cell counts, labels unusually busy cell-weeks as hotspots, derives history
features, trains and evaluates MLlib classifiers on a chronological split,
scores scoring requests and analyses the resulting prediction log.

Layout:

* ``hotgrid.functions`` - column expressions (parsing, calendar, grid).
* ``hotgrid.sources`` - readers and writers for the raw feed and stage tables.
* ``hotgrid.operators`` - ``DataFrame -> DataFrame`` operators.
* ``hotgrid.plans`` - end-to-end jobs and reports taking ``(spark, source_dir)``.
* ``hotgrid.streaming`` - Structured Streaming versions of the stateless and
  stateful jobs.
"""

__version__ = "0.1.0"
