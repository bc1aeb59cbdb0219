"""Whole-table plans: each public function takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds the input tables as ``<name>.parquet``.  Plans that
write (layers, catalog tables, marts) take their locations from keyword
arguments, or make a fresh folder under the session's shared checkpoint
folder when none is given.
"""
