"""Landing sources: the delivery manifest, CSV feed rows, saved API pages
and the outcome rules, plus readers for CSV and JSON files on disk."""

from patrolstar.sources.landing import Landing, read_landing

__all__ = ["Landing", "read_landing"]
