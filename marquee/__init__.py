"""Cinema scheduling and box-office analytics on Spark.

The package turns screening snapshots from a ticketing feed, a cinema dimension,
competitor lists and a paged price feed into the chain's report tables: per-film
KPIs at chain, centre, city and cinema level, advance-sales trends, schedule
coverage and compliance checks, competitor price comparisons and role-scoped
report lookups.

Layout:

- ``functions``  column expressions (title cleaning, business days, rounding, tags)
- ``sources``    readers for tables, landed snapshot files and the price feed; sinks
- ``operators``  DataFrame -> DataFrame building blocks, one module per report family
- ``plans``      the named queries and refresh jobs, composed from the operators
- ``streaming``  the continuous snapshot refresh on Structured Streaming
"""

__version__ = "0.1.0"
