"""Reading and writing: input tables, dated layers, CSV lines, JDBC and catalog tables."""

from cadenza.sources.layers import read_layer, stamp_date, write_date, write_layer
from cadenza.sources.tables import read_table, shared_dir

__all__ = ["read_table", "shared_dir", "read_layer", "write_date", "write_layer", "stamp_date"]
