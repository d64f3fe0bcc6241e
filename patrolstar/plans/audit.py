"""Audits of the landing zone and of release handling: what each delivery
contributed, whether every received row is accounted for, how releases
revise earlier ones, and labelling checks before locations are built."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patrolstar.functions.text import clean_text


def delivery_audit(deliveries: DataFrame, status: DataFrame, clean_crime: DataFrame,
                   clean_stops: DataFrame, bad_pages: DataFrame) -> DataFrame:
    """Per delivery: rows received, unreadable pages, rejected rows, rows
    loaded into the warehouse, and whether it is current, superseded or a copy."""
    def per_delivery(clean: DataFrame, with_ids: bool) -> DataFrame:
        ok = F.col("reject_reason").isNull()
        aggs = [F.count(F.lit(1)).alias("raw_rows"),
                F.count_if(~ok).alias("rejected_rows")]
        if with_ids:
            aggs += [F.count_distinct(F.when(ok, F.col("crime_id"))).alias("ids"),
                     F.count_if(ok & F.col("crime_id").isNull()).alias("no_id")]
            loaded = F.col("ids") + F.col("no_id")
        else:
            loaded = F.col("raw_rows") - F.col("rejected_rows")
        return (clean.groupBy("delivery_id").agg(*aggs)
                .select("delivery_id", "raw_rows", "rejected_rows", loaded.alias("accepted")))
    rows = per_delivery(clean_crime, True).unionByName(per_delivery(clean_stops, False))
    pages = bad_pages.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("bad_pages"))
    out = (status.select("delivery_id", "feed", "status")
           .join(rows, "delivery_id", "left").join(pages, "delivery_id", "left")
           .fillna(0, ["raw_rows", "rejected_rows", "accepted", "bad_pages"]))
    loaded = F.when(F.col("status") == "current", F.col("accepted")).otherwise(F.lit(0))
    return out.select("delivery_id", "feed", "status",
                      F.col("raw_rows").cast("bigint"), F.col("bad_pages").cast("bigint"),
                      F.col("rejected_rows").cast("bigint"), loaded.cast("bigint").alias("loaded_rows"))


def reconcile_counts(status: DataFrame, clean_crime: DataFrame, clean_stops: DataFrame,
                     fact_crime: DataFrame, fact_stop: DataFrame) -> DataFrame:
    """Per feed: raw = facts + rejected + superseded + repeated crime IDs."""
    cur = status.select("delivery_id", (F.col("status") == "current").alias("is_current"))

    def feed_counts(feed: str, clean: DataFrame, fact: DataFrame) -> DataFrame:
        ok = F.col("reject_reason").isNull()
        current_row = F.coalesce(F.col("is_current"), F.lit(False))
        cur_ok = ok & current_row
        if feed == "crime":
            keyed = cur_ok & F.col("crime_id").isNotNull()
            dup = F.count_if(keyed) - F.count_distinct(F.when(keyed, F.col("crime_id")))
        else:
            dup = F.lit(0)
        rows = clean.join(cur, "delivery_id", "left").agg(
            F.count(F.lit(1)).alias("raw_rows"), F.count_if(~ok).alias("rejected_rows"),
            F.count_if(ok & ~current_row).alias("superseded_rows"),
            dup.alias("duplicate_rows"), F.lit(0).cast("long").alias("fact_rows"))
        facts = fact.agg(*[F.lit(0).cast("long").alias(c) for c in
                           ["raw_rows", "rejected_rows", "superseded_rows", "duplicate_rows"]],
                         F.count(F.lit(1)).alias("fact_rows"))
        both = rows.unionByName(facts)
        cols = ["raw_rows", "rejected_rows", "superseded_rows", "duplicate_rows", "fact_rows"]
        return both.agg(*[F.sum(c).cast("bigint").alias(c) for c in cols]).select(
            F.lit(feed).alias("feed"), *cols)
    out = feed_counts("crime", clean_crime, fact_crime).unionByName(
        feed_counts("stops", clean_stops, fact_stop))
    balanced = (F.col("raw_rows") == F.col("fact_rows") + F.col("rejected_rows")
                + F.col("superseded_rows") + F.col("duplicate_rows"))
    return out.withColumn("balanced", balanced)


def _release_deliveries(deliveries: DataFrame) -> DataFrame:
    """One delivery per (force, month, release) of the crime feed (the
    smallest delivery_id), numbered by release within (force, month)."""
    rel = (deliveries.where(F.col("feed") == "crime")
           .groupBy("force_name", "month", "release").agg(F.min("delivery_id").alias("delivery_id")))
    w = Window.partitionBy("force_name", "month").orderBy("release")
    return rel.withColumn("rel_no", F.row_number().over(w)).withColumn(
        "n_releases", F.count(F.lit(1)).over(Window.partitionBy("force_name", "month")))


def _ids_per_release(clean_crime: DataFrame, rel: DataFrame) -> DataFrame:
    """Per (force, month, release number, crime_id): occurrences and outcome."""
    rows = (clean_crime.where(F.col("reject_reason").isNull() & F.col("crime_id").isNotNull())
            .select("delivery_id", "crime_id", "last_outcome_category")
            .join(rel.select("delivery_id", "force_name", "month", "release", "rel_no", "n_releases"),
                  "delivery_id", "inner"))
    return rows.groupBy("force_name", "month", "release", "rel_no", "n_releases", "crime_id").agg(
        F.count(F.lit(1)).alias("occ"), F.first("last_outcome_category").alias("outcome"))


def crime_outcome_transitions(deliveries: DataFrame, clean_crime: DataFrame) -> DataFrame:
    """Outcome pairs between consecutive releases of the same crime month,
    for IDs appearing exactly once in both."""
    ids = _ids_per_release(clean_crime, _release_deliveries(deliveries)).where(F.col("occ") == 1)
    a = ids.select("force_name", "month", "crime_id", "rel_no", F.col("outcome").alias("from_outcome"))
    b = ids.select("force_name", "month", "crime_id", (F.col("rel_no") - 1).alias("rel_no"),
                   F.col("outcome").alias("to_outcome"))
    return (a.join(b, ["force_name", "month", "crime_id", "rel_no"], "inner")
            .groupBy("from_outcome", "to_outcome")
            .agg(F.count(F.lit(1)).cast("bigint").alias("crimes")))


def release_revision_summary(deliveries: DataFrame, clean_crime: DataFrame) -> DataFrame:
    """First against latest release per (force, month) with several releases."""
    rel = _release_deliveries(deliveries).where(F.col("n_releases") >= 2)
    rel = rel.where((F.col("rel_no") == 1) | (F.col("rel_no") == F.col("n_releases")))
    ids = _ids_per_release(clean_crime, rel)
    first = ids.where(F.col("rel_no") == 1).select(
        "force_name", "month", "crime_id", F.col("occ").alias("o1"), F.col("outcome").alias("c1"))
    last = ids.where(F.col("rel_no") == F.col("n_releases")).select(
        "force_name", "month", "crime_id", F.col("occ").alias("o2"), F.col("outcome").alias("c2"))
    both = first.join(last, ["force_name", "month", "crime_id"], "full")
    changed = ((F.col("o1") == 1) & (F.col("o2") == 1) & ~F.col("c1").eqNullSafe(F.col("c2")))
    per = both.groupBy("force_name", "month").agg(
        F.count(F.col("o1")).alias("first_ids"), F.count(F.col("o2")).alias("latest_ids"),
        F.count_if(F.col("o1").isNull()).alias("added"),
        F.count_if(F.col("o2").isNull()).alias("dropped"),
        F.count_if(F.coalesce(changed, F.lit(False))).alias("outcome_changed"))
    meta = (rel.groupBy("force_name", "month").agg(
        F.max("n_releases").alias("n_releases"), F.min("release").alias("first_release"),
        F.max("release").alias("latest_release")))
    out = meta.join(per, ["force_name", "month"], "left").fillna(
        0, ["first_ids", "latest_ids", "added", "dropped", "outcome_changed"])
    return out.select("force_name", "month", F.col("n_releases").cast("bigint"), "first_release",
                      "latest_release",
                      *[F.col(c).cast("bigint") for c in
                        ["first_ids", "latest_ids", "added", "dropped", "outcome_changed"]])


def cross_border_crimes(staged_crime: DataFrame, current: DataFrame) -> DataFrame:
    """Rows of current CSV crime deliveries reported by one force but falling
    within another, per pair."""
    ids = current.where(F.col("feed") == "crime").select("delivery_id")
    rows = staged_crime.join(ids, "delivery_id", "left_semi").select(
        clean_text("reported_by").alias("reported_by"), clean_text("falls_within").alias("falls_within"))
    return (rows.where(F.col("reported_by").isNotNull() & F.col("falls_within").isNotNull()
                       & (F.col("reported_by") != F.col("falls_within")))
            .groupBy("reported_by", "falls_within")
            .agg(F.count(F.lit(1)).cast("bigint").alias("crimes")))


def area_consistency(latest_crimes: DataFrame) -> DataFrame:
    """Per area code: distinct names, distinct points and crimes."""
    rows = latest_crimes.where(F.col("lsoa_code").isNotNull())
    point = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
                   F.struct("latitude", "longitude"))
    return rows.groupBy("lsoa_code").agg(
        F.count_distinct("lsoa_name").cast("bigint").alias("n_names"),
        F.count_distinct(point).cast("bigint").alias("n_points"),
        F.count(F.lit(1)).cast("bigint").alias("crimes"))


def area_name_changes(clean_crime: DataFrame) -> DataFrame:
    """Small-area codes that accepted crime rows, across every received
    release, label with more than one name: the names in text order and the
    first and latest release carrying the code."""
    rows = clean_crime.where(F.col("reject_reason").isNull() & F.col("lsoa_code").isNotNull()
                             & F.col("lsoa_name").isNotNull())
    g = rows.groupBy("lsoa_code").agg(
        F.count_distinct("lsoa_name").cast("bigint").alias("n_names"),
        F.array_sort(F.collect_set("lsoa_name")).alias("names"),
        F.min("release").alias("first_release"), F.max("release").alias("latest_release"))
    return g.where(F.col("n_names") > 1)
