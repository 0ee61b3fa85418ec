"""hearth: ZIP-level housing affordability on Apache Spark.

The library cleans home values, fair market rents and county household incomes,
reconciles their county codes, builds a small set of key-checked warehouse
tables, scores every ZIP with a weighted affordability index, places it in one
of five nationwide percentile tiers and serves ZIP lookups and top-N-per-state
rankings.  Every step is a lazy DataFrame transformation, so Catalyst plans it
and the work spreads over the cluster.
"""

__version__ = "0.1.0"
