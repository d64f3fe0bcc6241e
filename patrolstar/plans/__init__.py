"""Job plans: cleaning, release selection, star construction, constraint
checks, reports, analyses, audits, marts and refreshes."""
