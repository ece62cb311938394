"""Structured Streaming jobs over landed day folders."""

from orderlake.streaming.ingest import (
    current_profit_customer,
    ingest_fact_stream,
    overview_from_groups,
    read_ingested_fact,
    read_log_stream,
    run_profit_customer_stream,
)

__all__ = [
    "current_profit_customer", "ingest_fact_stream", "overview_from_groups", "read_ingested_fact",
    "read_log_stream", "run_profit_customer_stream",
]
