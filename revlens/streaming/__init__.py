"""Streaming versions of the feed jobs."""

from revlens.streaming.feed import (
    latest_totals, new_versions, read_dedup_sink, read_feed_stream, run_revenue_by_region, run_sale_dedup,
    totals_after_deliveries,
)

__all__ = ["latest_totals", "new_versions", "read_dedup_sink", "read_feed_stream", "run_revenue_by_region",
           "run_sale_dedup", "totals_after_deliveries"]
