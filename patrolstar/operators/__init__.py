"""Reusable DataFrame operators: joins, key numbering, release selection,
record numbering, nearest-point lookup and approximate summaries."""
