"""Raw table schemas and readers, the warehouse writer and its SQL runner."""

from basketlens.sources.loader import (
    MissingColumnError, ShopTables, conform, load_shop_tables, read_source,
    source_row_counts,
)

__all__ = [
    "MissingColumnError", "ShopTables", "conform", "load_shop_tables", "read_source",
    "source_row_counts",
]
