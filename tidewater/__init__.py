"""tidewater: an online shop's lakehouse jobs on stock Apache Spark.

Raw landing files and change feeds become clean bronze, silver and gold
tables.  Every operator is a lazy DataFrame-to-DataFrame function; the jobs in
``tidewater.plans`` compose them over the shop's tables.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans", "session"]
