"""Warehouse constraints as data-quality queries.

Parquet tables do not enforce primary keys, foreign keys or NOT NULL, so
each declared constraint is a query returning (table_name, rule,
violations), one row per rule with zeros included.  Each table is scanned
once for all of its primary-key, NOT NULL and domain rules, except that
repeated fact keys are looked for apart, among the few that may repeat; each fact is
scanned once for all of its foreign keys, with every dimension's key set
joined as a lookup (broadcast when its size allows).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolstar.operators.joins import broadcast_if_small
from patrolstar.operators.repeats import split_repeated
from patrolstar.schemas import FACTS, STAR_TABLES, key_column

FOREIGN_KEYS = {
    "fact_crime_incident": {
        "date_key": "dim_date", "location_key": "dim_location",
        "police_force_key": "dim_police_force", "crime_type_key": "dim_crime_type",
        "crime_outcome_key": "dim_crime_outcome",
    },
    "fact_stop_search": {
        "date_key": "dim_date", "location_key": "dim_location",
        "police_force_key": "dim_police_force", "demographics_key": "dim_demographics",
        "search_outcome_key": "dim_search_outcome", "search_detail_key": "dim_search_detail",
    },
}

# Required non-key columns (demographics_key is deliberately nullable).
NOT_NULL = {
    "dim_date": ["full_date", "year", "month", "month_name"],
    "dim_police_force": ["force_name"],
    "dim_crime_type": ["crime_type_name"],
    "fact_crime_incident": ["date_key", "location_key", "police_force_key",
                            "crime_type_key", "crime_outcome_key"],
    "fact_stop_search": ["date_key", "location_key", "police_force_key",
                         "search_outcome_key", "search_detail_key"],
}

# Declared text lengths in characters, per table and column.
MAX_LENGTHS = {
    "dim_date": {"month_name": 20},
    "dim_location": {"lsoa_code": 20, "lsoa_name": 255, "location_description": 500},
    "dim_police_force": {"force_name": 100},
    "dim_crime_type": {"crime_type_name": 255},
    "dim_crime_outcome": {"outcome_name": 255},
    "dim_search_outcome": {"outcome_name": 255},
    "dim_demographics": {"gender": 20, "age_range": 20, "ethnicity_self_defined": 100,
                         "ethnicity_officer_defined": 100},
    "dim_search_detail": {"search_type": 50, "legislation_used": 500, "object_of_search": 255},
    "fact_crime_incident": {"crime_id": 50},
    "fact_stop_search": {"stop_id": 50},
}

DECIMAL_COLUMNS = {"dim_location": ["latitude", "longitude"]}

# Rules whose declared limit the feeds are known to exceed by design: the
# crime feed's identifiers are 64 characters and are never truncated.
OVERRIDDEN_RULES = {("fact_crime_incident", "max_length:crime_id:50")}


def _rules_of(table: str) -> list[tuple[str, Column]]:
    """(rule, violation count) pairs of one table, except foreign keys."""
    key = key_column(table)
    surplus = F.lit(0) if table in FACTS else F.count(key) - F.count_distinct(key)
    rules = [("primary_key", F.count_if(F.col(key).isNull()) + surplus)]
    rules += [(f"not_null:{c}", F.count_if(F.col(c).isNull())) for c in NOT_NULL.get(table, [])]
    rules += [(f"max_length:{c}:{n}", F.count_if(F.char_length(c) > n))
              for c, n in MAX_LENGTHS.get(table, {}).items()]
    rules += [(f"decimal_9_6:{c}",
               F.count_if(F.col(c).isNotNull() & F.col(c).try_cast("decimal(9,6)").isNull()))
              for c in DECIMAL_COLUMNS.get(table, [])]
    return rules


def _surplus_keys(fact: DataFrame, key: str) -> DataFrame:
    """One row: how many rows have a key that another row has already."""
    _, shared = split_repeated(fact.select(key), key)
    return shared.agg((F.count(key) - F.count_distinct(key)).alias("surplus"))


def _as_rows(table: str, agg: DataFrame, names: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"r{i}").cast("bigint").alias("violations"))
                      for i, n in enumerate(names)])
    return agg.select(F.explode(pairs).alias("x")).select(
        F.lit(table).alias("table_name"), "x.rule", "x.violations")


def table_rules(star: dict[str, DataFrame], *kinds: str) -> DataFrame:
    """Primary-key, NOT NULL and domain rules of all ten tables, one scan
    per table; with `kinds`, only rules whose names start so are computed."""
    parts = []
    for table in STAR_TABLES:
        rules = [r for r in _rules_of(table) if not kinds or r[0].startswith(kinds)]
        if not rules:
            continue
        agg = star[table].agg(*[expr.alias(f"r{i}") for i, (_, expr) in enumerate(rules)])
        if table in FACTS and rules[0][0] == "primary_key":
            agg = agg.crossJoin(_surplus_keys(star[table], key_column(table))).withColumn("r0", F.expr("r0 + surplus"))
        parts.append(_as_rows(table, agg, [r for r, _ in rules]))
    return reduce(DataFrame.unionByName, parts)


def check_primary_keys(star: dict[str, DataFrame]) -> DataFrame:
    """NULL keys plus surplus duplicates, per table."""
    return table_rules(star, "primary_key")


def check_not_null(star: dict[str, DataFrame]) -> DataFrame:
    """NULLs in required columns, one row per column."""
    return table_rules(star, "not_null:")


def check_domains(star: dict[str, DataFrame]) -> DataFrame:
    """Text longer than its declared length, and coordinates outside
    decimal(9,6), one row per rule."""
    return table_rules(star, "max_length:", "decimal_9_6:")


def check_foreign_keys(star: dict[str, DataFrame],
                       sizes: dict[str, int] | None = None) -> DataFrame:
    """Fact rows whose non-NULL key matches no dimension row; one scan per fact."""
    sizes = sizes or {}
    parts = []
    for fact, refs in FOREIGN_KEYS.items():
        df = star[fact].select(*refs)
        names = []
        for i, (col, dim) in enumerate(refs.items()):
            keys = star[dim].select(F.col(key_column(dim)).alias(col)).distinct().withColumn(
                f"__hit{i}", F.lit(True))
            df = df.join(broadcast_if_small(keys, known_rows=sizes.get(dim)), col, "left")
            names.append(f"fk:{col}")
        agg = df.agg(*[F.count_if(F.col(c).isNotNull() & F.col(f"__hit{i}").isNull()).alias(f"r{i}")
                       for i, c in enumerate(refs)])
        parts.append(_as_rows(fact, agg, names))
    return reduce(DataFrame.unionByName, parts)


def all_checks(star: dict[str, DataFrame], sizes: dict[str, int] | None = None) -> DataFrame:
    """Every rule of the four checks in one table."""
    return table_rules(star).unionByName(check_foreign_keys(star, sizes))


def blocking_violations(checks: DataFrame) -> DataFrame:
    """Rule rows that must stop publishing: any count above zero, except
    rules whose declared limit is overridden by design."""
    overridden = F.lit(False)
    for table, rule in OVERRIDDEN_RULES:
        overridden = overridden | ((F.col("table_name") == table) & (F.col("rule") == rule))
    return checks.where((F.col("violations") > 0) & ~overridden)
