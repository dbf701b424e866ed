"""ashpanel: smoking-attributable mortality analytics on Spark.

The library turns raw death-record deliveries and yearly price and spending
indicators into a clean one-row-per-area-and-year panel, profiles and audits
the inputs, screens features by correlation, and fits and evaluates
regression models, all as Spark DataFrame plans.

Subpackages:

* ``sources``   - typed readers for the Parquet tables, CSV files and uploaded CSV text
* ``functions`` - column expressions: lenient and strict number parsing, pattern tests,
  missing-value tests, repeatable hash splits
* ``operators`` - reusable DataFrame operators: latest version per key, widening,
  profiles, correlations, rankings, regression fitting and evaluation
* ``plans``     - the named jobs, each a function of ``(spark, data_dir)``
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
