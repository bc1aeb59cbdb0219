"""cadenza: batch and streaming analytics over a music catalogue, built on Spark.

Raw track deliveries and the artist table are validated, typed, split into
per-artist credits, joined to artist attributes, ranked and summarised into
marts, pages and chart datasets.  Every operator is a DataFrame function made
of Spark's own expressions, so Catalyst prunes columns, pushes filters into the
Parquet scan and keeps the work inside whole-stage code generation.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
