"""Analyses over the star: activity by area and month, search
effectiveness, demographic profiles, crime resolution, trends, seasons,
rising areas, association of crimes with stops, dashboard KPIs and
approximate summaries.

Facts are first counted per dimension key (a partial aggregation that
shrinks them to one row per key combination); only those counts meet the
dimensions.  Dense area-by-month panels are generated per area with
`sequence` over the calendar span rather than by pairing tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patrolstar.functions.rates import percent

Star = dict[str, DataFrame]


def _by_key(fact: DataFrame, *keys: str | Column) -> DataFrame:
    return fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def _ym(date_key: str = "date_key") -> list[Column]:
    return [F.floor(F.col(date_key) / 10000).cast("int").alias("year"),
            (F.floor(F.col(date_key) / 100) % 100).cast("int").alias("month")]


def _successful(star: Star) -> DataFrame:
    return star["dim_search_outcome"].select(
        "search_outcome_key", F.coalesce(F.col("is_successful"), F.lit(False)).alias("succ"))


def _resolved(star: Star) -> DataFrame:
    return star["dim_crime_outcome"].select(
        "crime_outcome_key", F.coalesce(F.col("is_resolved"), F.lit(False)).alias("res"))


def _sum_if(flag: str, count: str = "n") -> Column:
    return F.sum(F.when(F.col(flag), F.col(count)).otherwise(F.lit(0))).cast("bigint")


def _area(star: Star) -> DataFrame:
    return star["dim_location"].select("location_key", "lsoa_code")


# ---------------------------------------------------------------- activity

def combined_activity(star: Star) -> DataFrame:
    """Crimes, stops and successful stops per (lsoa_code, year, month);
    unlocated activity keeps a NULL code so totals reconcile."""
    crimes = (_by_key(star["fact_crime_incident"], "location_key", *_ym())
              .join(_area(star), "location_key", "inner")
              .groupBy("lsoa_code", "year", "month")
              .agg(F.sum("n").cast("bigint").alias("crimes")))
    stops = (_by_key(star["fact_stop_search"], "location_key", "search_outcome_key", *_ym())
             .join(_successful(star), "search_outcome_key", "inner")
             .join(_area(star), "location_key", "inner")
             .groupBy("lsoa_code", "year", "month")
             .agg(F.sum("n").cast("bigint").alias("stops"), _sum_if("succ").alias("successful_stops")))
    keys = ["lsoa_code", "year", "month"]
    c = crimes.select(*[F.col(k).alias(f"c_{k}") for k in keys], "crimes")
    s = stops.select(*[F.col(k).alias(f"s_{k}") for k in keys], "stops", "successful_stops")
    cond = (F.col("c_lsoa_code").eqNullSafe(F.col("s_lsoa_code"))
            & (F.col("c_year") == F.col("s_year")) & (F.col("c_month") == F.col("s_month")))
    joined = c.join(s, cond, "full")
    return joined.select(
        *[F.coalesce(F.col(f"c_{k}"), F.col(f"s_{k}")).alias(k) for k in keys],
        F.coalesce("crimes", F.lit(0)).cast("bigint").alias("crimes"),
        F.coalesce("stops", F.lit(0)).cast("bigint").alias("stops"),
        F.coalesce("successful_stops", F.lit(0)).cast("bigint").alias("successful_stops"))


# ------------------------------------------------------ search effectiveness

def _effectiveness(star: Star, keys: list[str], joins: list[tuple[str, str]]) -> DataFrame:
    fact_keys = [k for _, k in joins]
    per = (_by_key(star["fact_stop_search"], "search_outcome_key", *fact_keys)
           .join(_successful(star), "search_outcome_key", "inner"))
    for dim, key in joins:
        per = per.join(star[dim], key, "inner")
    agg = per.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("total_stops"),
                                 _sum_if("succ").alias("successful_stops"))
    return agg.select(*keys, "total_stops", "successful_stops",
                      percent(F.col("successful_stops"), F.col("total_stops")).alias("success_rate"))


def search_effectiveness_by_force(star: Star) -> DataFrame:
    return _effectiveness(star, ["force_name"], [("dim_police_force", "police_force_key")])


def search_effectiveness_by_detail(star: Star) -> DataFrame:
    return _effectiveness(star, ["search_type", "legislation_used", "object_of_search"],
                          [("dim_search_detail", "search_detail_key")])


def search_effectiveness_by_month(star: Star) -> DataFrame:
    per = (_by_key(star["fact_stop_search"], "search_outcome_key", "police_force_key", *_ym())
           .join(_successful(star), "search_outcome_key", "inner")
           .join(star["dim_police_force"], "police_force_key", "inner"))
    agg = per.groupBy("force_name", "year", "month").agg(
        F.sum("n").cast("bigint").alias("total_stops"), _sum_if("succ").alias("successful_stops"))
    return agg.select("force_name", "year", "month", "total_stops", "successful_stops",
                      percent(F.col("successful_stops"), F.col("total_stops")).alias("success_rate"))


def linked_outcome_rate(star: Star) -> DataFrame:
    """Per outcome: linked, unlinked and unknown counts; rate over known."""
    per = _by_key(star["fact_stop_search"], "search_outcome_key", "is_linked_to_object")
    joined = per.join(star["dim_search_outcome"].select("search_outcome_key", "outcome_name"),
                      "search_outcome_key", "inner")
    lk = F.col("is_linked_to_object")
    agg = joined.groupBy("outcome_name").agg(
        F.sum(F.when(lk == F.lit(True), F.col("n")).otherwise(0)).cast("bigint").alias("linked"),
        F.sum(F.when(lk == F.lit(False), F.col("n")).otherwise(0)).cast("bigint").alias("unlinked"),
        F.sum(F.when(lk.isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("unknown"))
    return agg.select("outcome_name", "linked", "unlinked", "unknown",
                      percent(F.col("linked"), F.col("linked") + F.col("unlinked")).alias("linked_rate"))


def demographic_profile(star: Star) -> DataFrame:
    """Share of stops, success rate and rate relative to the overall rate
    per (officer-defined ethnicity, age range, gender)."""
    per = (_by_key(star["fact_stop_search"], "demographics_key", "search_outcome_key")
           .join(_successful(star), "search_outcome_key", "inner")
           .join(star["dim_demographics"], "demographics_key", "left"))
    keys = ["ethnicity_officer_defined", "age_range", "gender"]
    g = per.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("stops"), _sum_if("succ").alias("ok"))
    total = Window.partitionBy()
    all_stops = F.sum("stops").over(total)
    all_ok = F.sum("ok").over(total)
    overall = percent(all_ok, all_stops)
    rate = percent(F.col("ok"), F.col("stops"))
    return g.select(*keys, "stops", percent(F.col("stops"), all_stops).alias("share_pct"),
                    rate.alias("success_rate"),
                    F.try_divide(rate, F.when(overall != 0, overall)).alias("relative_success"))


def self_vs_officer_ethnicity(star: Star) -> DataFrame:
    per = _by_key(star["fact_stop_search"].where(F.col("demographics_key").isNotNull()),
                  "demographics_key")
    g = (per.join(star["dim_demographics"], "demographics_key", "inner")
         .groupBy("ethnicity_self_defined", "ethnicity_officer_defined")
         .agg(F.sum("n").cast("bigint").alias("stops")))
    w = Window.partitionBy("ethnicity_self_defined")
    return g.select("ethnicity_self_defined", "ethnicity_officer_defined", "stops",
                    percent(F.col("stops"), F.sum("stops").over(w)).alias("share_of_self_pct"))


def outcome_mix_by_object(star: Star) -> DataFrame:
    per = _by_key(star["fact_stop_search"], "search_detail_key", "search_outcome_key")
    g = (per.join(star["dim_search_detail"].select("search_detail_key", "object_of_search"),
                  "search_detail_key", "inner")
         .join(star["dim_search_outcome"].select("search_outcome_key", "outcome_name"),
               "search_outcome_key", "inner")
         .groupBy("object_of_search", "outcome_name").agg(F.sum("n").cast("bigint").alias("stops")))
    w = Window.partitionBy("object_of_search")
    return g.select("object_of_search", "outcome_name", "stops",
                    percent(F.col("stops"), F.sum("stops").over(w)).alias("share_pct"))


def adjusted_success_by_ethnicity(star: Star) -> DataFrame:
    """Successes per officer-defined ethnicity against those expected if every
    search succeeded as often as all searches by the same force, under the
    same power and for the same object."""
    alike = ["police_force_key", "search_detail_key"]
    stops = star["fact_stop_search"].where(F.col("demographics_key").isNotNull())
    per = (_by_key(stops, *alike, "demographics_key", "search_outcome_key")
           .join(_successful(star), "search_outcome_key", "inner")
           .join(star["dim_demographics"].select("demographics_key", "ethnicity_officer_defined"),
                 "demographics_key", "inner")
           .groupBy(*alike, "ethnicity_officer_defined")
           .agg(F.sum("n").cast("bigint").alias("n"), _sum_if("succ").alias("ok")))
    w = Window.partitionBy(*alike)
    expected = F.col("n") * (F.sum("ok").over(w) / F.sum("n").over(w))
    g = per.withColumn("expected", expected).groupBy("ethnicity_officer_defined").agg(
        F.sum("n").cast("bigint").alias("stops"), F.sum("ok").cast("bigint").alias("successful_stops"),
        F.sum("expected").alias("expected_successes"))
    return g.withColumn("success_ratio", F.try_divide("successful_stops", "expected_successes"))


def search_reason_local_crime(star: Star) -> DataFrame:
    """Per object of search and crime type: the type's share of crimes where
    people are searched for the object, against its share of all crimes.
    Only stops and crimes with a small area count."""
    area = star["dim_location"].where(F.col("lsoa_code").isNotNull()).select("location_key", "lsoa_code")
    stops = (_by_key(star["fact_stop_search"], "location_key", "search_detail_key")
             .join(area, "location_key", "inner")
             .join(star["dim_search_detail"].select("search_detail_key", "object_of_search"),
                   "search_detail_key", "inner")
             .groupBy("object_of_search", "lsoa_code").agg(F.sum("n").cast("bigint").alias("stops")))
    crimes = (_by_key(star["fact_crime_incident"], "location_key", "crime_type_key")
              .join(area, "location_key", "inner").join(star["dim_crime_type"], "crime_type_key", "inner")
              .groupBy("lsoa_code", "crime_type_name").agg(F.sum("n").cast("bigint").alias("crimes")))
    in_area = Window.partitionBy("lsoa_code")
    mix = crimes.select("lsoa_code", "crime_type_name",
                        percent(F.col("crimes"), F.sum("crimes").over(in_area)).alias("pct"))
    local = (stops.join(mix, "lsoa_code", "inner")
             .groupBy(F.col("object_of_search").alias("object"), F.col("crime_type_name").alias("type"))
             .agg(F.sum(F.col("stops") * F.col("pct")).alias("weighted")))
    objects = stops.groupBy("object_of_search").agg(F.sum("stops").cast("bigint").alias("stops"))
    types = crimes.groupBy("crime_type_name").agg(F.sum("crimes").alias("crimes"))
    types = types.select("crime_type_name", percent(F.col("crimes"), F.sum("crimes").over(Window.partitionBy()))
                         .alias("overall_share_pct"))
    # The result itself has a row for every pair of the two short category lists.
    pairs = objects.crossJoin(types)
    found = pairs.join(local, F.col("object_of_search").eqNullSafe(F.col("object"))
                       & (F.col("crime_type_name") == F.col("type")), "left")
    share = F.coalesce("weighted", F.lit(0.0)) / F.col("stops")
    return found.select("object_of_search", "crime_type_name", "stops", share.alias("local_share_pct"),
                        "overall_share_pct", (share / F.col("overall_share_pct")).alias("concentration"))


# ------------------------------------------------------------ crime profile

def crime_profile_by_type(star: Star) -> DataFrame:
    per = (_by_key(star["fact_crime_incident"], "crime_type_key", "crime_outcome_key")
           .join(_resolved(star), "crime_outcome_key", "inner")
           .join(star["dim_crime_type"], "crime_type_key", "inner"))
    g = per.groupBy("crime_type_name").agg(F.sum("n").cast("bigint").alias("incidents"),
                                           _sum_if("res").alias("resolved"))
    return g.select("crime_type_name", "incidents", "resolved",
                    percent(F.col("resolved"), F.col("incidents")).alias("pct_resolved"))


def crime_profile_by_area_month(star: Star) -> DataFrame:
    per = (_by_key(star["fact_crime_incident"], "location_key", "crime_outcome_key", *_ym())
           .join(_resolved(star), "crime_outcome_key", "inner")
           .join(_area(star), "location_key", "inner"))
    g = per.groupBy("lsoa_code", "year", "month").agg(
        F.sum("n").cast("bigint").alias("incidents"), _sum_if("res").alias("resolved"))
    return g.select("lsoa_code", "year", "month", "incidents", "resolved",
                    percent(F.col("resolved"), F.col("incidents")).alias("pct_resolved"))


def top_crime_types_by_area(star: Star, k: int = 3) -> DataFrame:
    per = (_by_key(star["fact_crime_incident"], "location_key", "crime_type_key")
           .join(_area(star).where(F.col("lsoa_code").isNotNull()), "location_key", "inner")
           .join(star["dim_crime_type"], "crime_type_key", "inner")
           .groupBy("lsoa_code", "crime_type_name").agg(F.sum("n").cast("bigint").alias("crimes")))
    w = Window.partitionBy("lsoa_code").orderBy(F.desc("crimes"), F.asc("crime_type_name"))
    return (per.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("lsoa_code", "rank", "crime_type_name", "crimes"))


# ------------------------------------------------------------ time series

def _month_index(year: Column, month: Column) -> Column:
    return year * 12 + month - 1


def calendar_months(star: Star) -> tuple[int, int] | None:
    """First and last month of dim_date as month indexes (year*12+month-1)."""
    row = star["dim_date"].agg(F.min(_month_index(F.col("year"), F.col("month"))).alias("lo"),
                               F.max(_month_index(F.col("year"), F.col("month"))).alias("hi")).first()
    return None if row is None or row["lo"] is None else (int(row["lo"]), int(row["hi"]))


def _explode_months(df: DataFrame, span: tuple[int, int] | None) -> DataFrame:
    """Each row once per calendar month of the span, as (year, month, mi)."""
    lo, hi = span if span else (0, -1)
    mi = F.explode(F.sequence(F.lit(lo), F.lit(hi)))
    out = df.withColumn("mi", mi) if span else df.withColumn("mi", F.lit(None).cast("int")).limit(0)
    return out.withColumn("year", F.floor(F.col("mi") / 12).cast("int")).withColumn(
        "month", (F.col("mi") % 12 + 1).cast("int"))


def joint_increase(monthly: DataFrame) -> DataFrame:
    """Month-on-month change of both totals; both_rise when both are above 0."""
    w = Window.orderBy("year", "month")
    dc = F.col("total_crime_incidents") - F.lag("total_crime_incidents").over(w)
    ds = F.col("total_stop_events") - F.lag("total_stop_events").over(w)
    out = monthly.select("year", "month", "total_crime_incidents", "total_stop_events",
                         dc.cast("bigint").alias("crime_change"), ds.cast("bigint").alias("stop_change"))
    both = F.when(F.col("crime_change").isNull() | F.col("stop_change").isNull(),
                  F.lit(None).cast("boolean")).otherwise(
        (F.col("crime_change") > 0) & (F.col("stop_change") > 0))
    return out.withColumn("both_rise", both)


def seasonal_activity(monthly: DataFrame) -> DataFrame:
    """Mean monthly totals per season; Winter (Dec-Feb) takes January's year."""
    m = F.col("month")
    season = (F.when(m.isin(12, 1, 2), F.lit("Winter")).when(m.isin(3, 4, 5), F.lit("Spring"))
              .when(m.isin(6, 7, 8), F.lit("Summer")).otherwise(F.lit("Autumn")))
    season_year = F.when(m == 12, F.col("year") + 1).otherwise(F.col("year")).cast("int")
    order = (F.when(m.isin(12, 1, 2), 0).when(m.isin(3, 4, 5), 1).when(m.isin(6, 7, 8), 2)
             .otherwise(3))
    g = (monthly.withColumn("season", season).withColumn("season_year", season_year)
         .withColumn("ord", order)
         .groupBy("season_year", "season", "ord")
         .agg(F.count(F.lit(1)).cast("int").alias("months"),
              F.avg(F.col("total_crime_incidents").cast("double")).alias("mean_crimes"),
              F.avg(F.col("total_stop_events").cast("double")).alias("mean_stops")))
    w = Window.orderBy("season_year", "ord")
    dc = F.col("mean_crimes") - F.lag("mean_crimes").over(w)
    ds = F.col("mean_stops") - F.lag("mean_stops").over(w)
    out = g.select("season_year", "season", "months", "mean_crimes", "mean_stops",
                   dc.alias("crime_change"), ds.alias("stop_change"), "ord")
    both = F.when(F.col("crime_change").isNull() | F.col("stop_change").isNull(),
                  F.lit(None).cast("boolean")).otherwise(
        (F.col("crime_change") > 0) & (F.col("stop_change") > 0))
    return out.withColumn("both_rise", both).orderBy("season_year", "ord").drop("ord")


def _area_month_counts(star: Star) -> DataFrame:
    """Crimes and stops per (lsoa_code, mi) for located facts."""
    def side(fact: str, name: str) -> DataFrame:
        per = _by_key(star[fact], "location_key", *_ym())
        return (per.join(_area(star).where(F.col("lsoa_code").isNotNull()), "location_key", "inner")
                .withColumn("mi", _month_index(F.col("year"), F.col("month")))
                .groupBy("lsoa_code", "mi").agg(F.sum("n").cast("bigint").alias(name)))
    c, s = side("fact_crime_incident", "crimes"), side("fact_stop_search", "stops")
    return c.join(s, ["lsoa_code", "mi"], "full")


def area_month_panel(star: Star, span: tuple[int, int] | None = None) -> DataFrame:
    """Every located area of dim_location times every month of dim_date,
    with crime and stop counts zero-filled."""
    span = span if span is not None else calendar_months(star)
    areas = star["dim_location"].where(F.col("lsoa_code").isNotNull()).select("lsoa_code").distinct()
    panel = _explode_months(areas, span)
    counts = _area_month_counts(star)
    return (panel.join(counts, ["lsoa_code", "mi"], "left")
            .select("lsoa_code", "year", "month",
                    F.coalesce("crimes", F.lit(0)).cast("bigint").alias("crimes"),
                    F.coalesce("stops", F.lit(0)).cast("bigint").alias("stops"), "mi"))


def rising_areas(star: Star, k: int = 10) -> DataFrame:
    """Per month (except the first), the k areas whose crimes rose most."""
    span = calendar_months(star)
    panel = area_month_panel(star, span)
    w = Window.partitionBy("lsoa_code").orderBy("mi")
    rise = F.col("crimes") - F.lag("crimes").over(w)
    ranked = panel.withColumn("rise", rise.cast("bigint")).where(F.col("rise").isNotNull())
    wr = Window.partitionBy("mi").orderBy(F.desc("rise"), F.asc("lsoa_code"))
    return (ranked.withColumn("rank", F.row_number().over(wr).cast("int"))
            .where(F.col("rank") <= k)
            .select("year", "month", "rank", "lsoa_code", "crimes", "rise"))


def crime_stop_association(star: Star) -> DataFrame:
    """Per area: stops per 100 crimes and the Pearson correlation of the
    zero-filled monthly series (NULL when either is constant)."""
    panel = area_month_panel(star)
    c, s = F.col("crimes").cast("double"), F.col("stops").cast("double")
    g = panel.groupBy("lsoa_code").agg(
        F.sum("crimes").cast("bigint").alias("crimes"), F.sum("stops").cast("bigint").alias("stops"),
        F.covar_samp(c, s).alias("cov"), F.stddev_samp(c).alias("sc"), F.stddev_samp(s).alias("ss"))
    denom = F.when((F.col("sc") > 0) & (F.col("ss") > 0), F.col("sc") * F.col("ss"))
    return g.select("lsoa_code", "crimes", "stops",
                    percent(F.col("stops"), F.when(F.col("crimes") != 0, F.col("crimes")))
                    .alias("stops_per_100_crimes"),
                    F.try_divide(F.col("cov"), denom).alias("correlation"))


def rolling_area_crime_average(star: Star) -> DataFrame:
    panel = area_month_panel(star)
    w = Window.partitionBy("lsoa_code").orderBy("mi").rowsBetween(-2, 0)
    return panel.select("lsoa_code", "year", "month", "crimes",
                        F.avg(F.col("crimes").cast("double")).over(w).alias("rolling_mean"))


def force_month_over_month(star: Star) -> DataFrame:
    span = calendar_months(star)
    forces = star["dim_police_force"].select("police_force_key", "force_name")
    panel = _explode_months(forces, span)

    def side(fact: str, name: str) -> DataFrame:
        return (_by_key(star[fact], "police_force_key", *_ym())
                .select("police_force_key", _month_index(F.col("year"), F.col("month")).alias("mi"),
                        F.col("n").alias(name)))
    out = (panel.join(side("fact_crime_incident", "crimes"), ["police_force_key", "mi"], "left")
           .join(side("fact_stop_search", "stops"), ["police_force_key", "mi"], "left")
           .fillna(0, ["crimes", "stops"]))
    w = Window.partitionBy("police_force_key").orderBy("mi")
    return out.select("force_name", "year", "month",
                      F.col("crimes").cast("bigint").alias("crimes"),
                      F.col("stops").cast("bigint").alias("stops"),
                      (F.col("crimes") - F.lag("crimes").over(w)).cast("bigint").alias("crime_change"),
                      (F.col("stops") - F.lag("stops").over(w)).cast("bigint").alias("stop_change"))


# ------------------------------------------------------------ dashboards

def kpi_rollup(star: Star) -> DataFrame:
    """KPIs per force, year and month with subtotals per (force, year), per
    force and overall; rates recomputed from the summed counts."""
    crimes = (_by_key(star["fact_crime_incident"], "police_force_key", "crime_outcome_key", *_ym())
              .join(_resolved(star), "crime_outcome_key", "inner")
              .groupBy("police_force_key", "year", "month")
              .agg(F.sum("n").cast("bigint").alias("crimes"), _sum_if("res").alias("resolved_crimes")))
    stops = (_by_key(star["fact_stop_search"], "police_force_key", "search_outcome_key", *_ym())
             .join(_successful(star), "search_outcome_key", "inner")
             .groupBy("police_force_key", "year", "month")
             .agg(F.sum("n").cast("bigint").alias("stops"), _sum_if("succ").alias("successful_stops")))
    base = (crimes.join(stops, ["police_force_key", "year", "month"], "full")
            .join(star["dim_police_force"], "police_force_key", "inner")
            .fillna(0, ["crimes", "resolved_crimes", "stops", "successful_stops"]))
    rolled = base.rollup("force_name", "year", "month").agg(
        F.grouping_id().alias("gid"),
        F.sum("crimes").cast("bigint").alias("crimes"), F.sum("stops").cast("bigint").alias("stops"),
        F.sum("successful_stops").cast("bigint").alias("successful_stops"),
        F.sum("resolved_crimes").cast("bigint").alias("resolved_crimes"))
    level = (F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2)
             .otherwise(3)).cast("int")
    return rolled.select(
        level.alias("level"), "force_name", "year", "month", "crimes", "stops",
        "successful_stops", "resolved_crimes",
        percent(F.col("successful_stops"), F.when(F.col("stops") != 0, F.col("stops")))
        .alias("success_rate"),
        percent(F.col("resolved_crimes"), F.when(F.col("crimes") != 0, F.col("crimes")))
        .alias("pct_resolved"))


def unlocated_share(star: Star) -> DataFrame:
    unloc = star["dim_location"].select(
        "location_key", F.col("latitude").isNull().alias("unloc"))
    parts = []
    for feed, fact in [("crime", "fact_crime_incident"), ("stops", "fact_stop_search")]:
        per = (_by_key(star[fact], "police_force_key", "location_key", *_ym())
               .join(unloc, "location_key", "inner")
               .join(star["dim_police_force"], "police_force_key", "inner")
               .groupBy("force_name", "year", "month")
               .agg(F.sum("n").cast("bigint").alias("rows"), _sum_if("unloc").alias("unlocated")))
        parts.append(per.select(F.lit(feed).alias("feed"), "*"))
    out = parts[0].unionByName(parts[1])
    return out.select("feed", "force_name", "year", "month", "rows", "unlocated",
                      percent(F.col("unlocated"), F.col("rows")).alias("pct_unlocated"))


# ------------------------------------------------------------ approximate

def approx_distinct_areas_by_force(star: Star, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct located areas per force."""
    pairs = (star["fact_crime_incident"].select("police_force_key", "location_key")
             .unionByName(star["fact_stop_search"].select("police_force_key", "location_key"))
             .distinct())
    est = (pairs.join(_area(star).where(F.col("lsoa_code").isNotNull()), "location_key", "inner")
           .groupBy("police_force_key")
           .agg(F.approx_count_distinct("lsoa_code", rsd).alias("approx_areas")))
    return (star["dim_police_force"].join(est, "police_force_key", "left")
            .select("force_name", F.coalesce("approx_areas", F.lit(0)).cast("bigint")
                    .alias("approx_areas")))


def approx_area_stop_quantiles(star: Star, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of stops per located
    area-month, per force (Greenwald-Khanna sketches, merged per force)."""
    per = (_by_key(star["fact_stop_search"], "police_force_key", "location_key", *_ym())
           .join(_area(star).where(F.col("lsoa_code").isNotNull()), "location_key", "inner")
           .groupBy("police_force_key", "lsoa_code", "year", "month")
           .agg(F.sum("n").cast("bigint").alias("stops")))
    q = (per.groupBy("police_force_key")
         .agg(F.count(F.lit(1)).cast("bigint").alias("n"),
              F.percentile_approx("stops", [0.5, 0.9], accuracy).alias("q")))
    return (q.join(star["dim_police_force"], "police_force_key", "inner")
            .select("force_name", "n", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90")))
