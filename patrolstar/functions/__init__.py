"""Column-level functions: text cleaning, parsing, hashing and rates.

All of them build Catalyst expressions from built-in functions, so they run
inside whole-stage code generation on the executors.
"""

from patrolstar.functions.text import (
    clean_text, parse_flag, parse_local_timestamp, parse_month, parse_coordinates,
)
from patrolstar.functions.rates import (
    count_true, percent, round_half_up_2, share_pct,
)
from patrolstar.functions.hashing import record_hash, text_of

__all__ = [
    "clean_text", "parse_flag", "parse_local_timestamp", "parse_month",
    "parse_coordinates", "count_true", "percent", "round_half_up_2", "share_pct",
    "record_hash", "text_of",
]
