"""Readers for the input sheets and metrics log, and the table publisher."""

from tillroll.sources.sheets import read_sheet, read_sheets, sheet_paths
from tillroll.sources.metrics_log import read_metrics_log
from tillroll.sources.tables import publish_table, read_published

__all__ = [
    "read_sheet",
    "read_sheets",
    "sheet_paths",
    "read_metrics_log",
    "publish_table",
    "read_published",
]
