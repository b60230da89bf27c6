"""The dated report table and its day-level operations."""

from searchlens.sinks.report_table import DayExistsError, ReportTable

__all__ = ["DayExistsError", "ReportTable"]
