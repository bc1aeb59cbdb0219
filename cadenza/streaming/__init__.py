"""Structured Streaming jobs over arriving deliveries and the artist change feed.

Every job reads Parquet files as they land (declared schema, no inference),
keeps its progress and state in a checkpoint folder, and writes through a
sink that is idempotent per micro-batch, so a job stopped at any point and
restarted on the same checkpoint ends with exactly the rows of one clean run.
"""
