"""spindle: exploratory analyses of large tables, written as Spark DataFrame jobs.

Subpackages:

* ``sources``   -- explicit table schemas, delimited-text readers and writers.
* ``functions`` -- Column expressions: money parsing, years from text, flags, rates.
* ``operators`` -- reusable DataFrame -> DataFrame steps: unpivots, career windows,
  fits, histograms, density grids, class breaks, polygon tables, latest-row merges.
* ``plans``     -- the end-to-end analyses (pitching, hospital charges, rentals).
* ``streaming`` -- incremental versions of the pitcher-season and calendar jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
