"""The search report and per-session summaries over streams of session rows."""

from searchlens.streaming.stream import (
    finalize_search_kpis,
    start_search_kpis_stream,
    start_session_search_stats_stream,
)

__all__ = ["finalize_search_kpis", "start_search_kpis_stream", "start_session_search_stats_stream"]
