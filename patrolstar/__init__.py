"""patrolstar: a PySpark warehouse for monthly policing feeds.

Reads street-crime and stop-and-search deliveries as they land (CSV rows and
saved API pages), cleans and validates them, keeps the current release of
every (feed, force, month), builds a star schema of eight dimensions and two
facts on Parquet, checks its constraints, refreshes it incrementally, and
answers reporting and analysis questions over it.

Every step is a DataFrame-in, DataFrame-out function so that Catalyst plans
the whole job; nothing passes through Python row by row.
"""

__version__ = "0.1.0"
