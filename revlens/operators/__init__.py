"""Reusable DataFrame -> DataFrame building blocks."""

from revlens.operators.aggregate import ordered, revenue_by, sort_key
from revlens.operators.dedup import first_versions, latest_versions, pick_version
from revlens.operators.ranking import rank_within, top_n, top_n_per_group

__all__ = ["ordered", "revenue_by", "sort_key", "first_versions", "latest_versions",
           "pick_version", "rank_within", "top_n", "top_n_per_group"]
