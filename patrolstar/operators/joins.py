"""Join helpers: null-safe lookups and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have and still be broadcast.
# Dimension tables below this bound fit comfortably in executor memory
# (well under 64 MB at a few hundred bytes per row).
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       known_rows: int | None = None) -> DataFrame:
    """Hint a broadcast only when the side has at most `max_rows` rows.

    The row count is taken from `known_rows` when the caller already knows
    it (for instance from a stored table's manifest), else counted.  Larger
    sides are left to the planner, which shuffles them and lets adaptive
    execution split skewed partitions.
    """
    rows = known_rows if known_rows is not None else df.count()
    return F.broadcast(df) if rows <= max_rows else df


def lookup_key(facts: DataFrame, dim: DataFrame, key: str,
               pairs: list[tuple[str, str]], how: str = "left") -> DataFrame:
    """Attach `dim[key]` to each fact row whose values equal a member.

    `pairs` maps fact columns to dimension columns; NULL equals NULL.  The
    dimension columns other than the key do not survive the join.
    """
    renamed = dim.select(F.col(key), *[F.col(d).alias(f"__m_{d}") for _, d in pairs])
    cond = None
    for f_col, d_col in pairs:
        c = facts[f_col].eqNullSafe(renamed[f"__m_{d_col}"])
        cond = c if cond is None else cond & c
    joined = facts.join(renamed, cond, how)
    return joined.drop(*[f"__m_{d}" for _, d in pairs])


def lookup_key_at_any_size(facts: DataFrame, dim: DataFrame, key: str, pairs: list[tuple[str, str]],
                           known_rows: int | None = None) -> DataFrame:
    """`lookup_key` for dimensions that grow with the facts: broadcast while
    they, or the members that the facts hold, are few, else shuffled with hot
    members split off."""
    rows = known_rows if known_rows is not None else dim.count()
    if rows <= BROADCAST_MAX_ROWS:
        return lookup_key(facts, F.broadcast(dim), key, pairs)

    def member(columns: list[str]) -> Column:
        # Equal structs may hold NULLs in the same places.
        return F.struct(*[F.col(c).alias(f"m{i}") for i, c in enumerate(columns)]).alias("__member")

    looked_up = [f for f, _ in pairs]
    members = dim.select(member([d for _, d in pairs]), key)
    held = facts.select(member(looked_up))
    if held.agg(F.approx_count_distinct(F.xxhash64("__member"))).first()[0] <= BROADCAST_MAX_ROWS:
        few = members.join(F.broadcast(held.distinct()), "__member", "left_semi")
        return lookup_key(facts, F.broadcast(few.select(key, "__member.*")), key,
                          [(f, f"m{i}") for i, f in enumerate(looked_up)])
    # The member holds the looked-up values, so they are moved once.
    keyed = facts.select(*[c for c in facts.columns if c not in looked_up], member(looked_up))
    joined = skew_split_join(keyed, members, ["__member"])
    values = [F.col(f"__member.m{i}").alias(f) for i, f in enumerate(looked_up)]
    return joined.select("*", *values).select(*facts.columns, key)


# A key with more rows than this is joined by broadcast rather than shuffle.
HOT_KEY_ROWS = 1_000_000
# Beyond HOT_KEY_ROWS times this many rows, only keys with a greater share
# count as hot, which bounds what is broadcast.
MAX_HOT_KEYS = 10_000


def skew_split_join(facts: DataFrame, lookup: DataFrame, keys: list[str],
                    hot_rows: int | None = None) -> DataFrame:
    """Left join of `facts` to `lookup` (unique on `keys`) that splits hot keys.

    Keys holding more than `hot_rows` fact rows are found with a map-side
    combined count.  By default there are at most `MAX_HOT_KEYS` of them, so
    they and their lookup rows are broadcast.  All other keys join by
    shuffle.  A key that holds a third of all rows thus never lands in a
    single task.
    """
    if hot_rows is None:
        hot_rows = max(HOT_KEY_ROWS, facts.count() // MAX_HOT_KEYS)
    hot = (facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
           .where(F.col("__n") > hot_rows).select(*keys))
    hot = F.broadcast(hot)
    cold_part = facts.join(hot, keys, "left_anti").join(lookup, keys, "left")
    hot_lookup = F.broadcast(lookup.join(hot, keys, "left_semi"))
    hot_part = facts.join(hot, keys, "left_semi").join(hot_lookup, keys, "left")
    return cold_part.unionByName(hot_part)
