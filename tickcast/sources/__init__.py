"""Table sources and sinks."""

from tickcast.sources.tables import (
    SCHEMAS,
    read_corporate_actions,
    read_exchange_holidays,
    read_forecasts,
    read_listings,
    read_metrics,
    read_quotes,
    read_sheet_lines,
    read_table,
    table_path,
)

__all__ = [
    "SCHEMAS",
    "read_corporate_actions",
    "read_exchange_holidays",
    "read_forecasts",
    "read_listings",
    "read_metrics",
    "read_quotes",
    "read_sheet_lines",
    "read_table",
    "table_path",
]
