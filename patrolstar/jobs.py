"""Runnable jobs: one function per report, check or load step.

Every job takes a Spark session and the folder holding the landing tables
(`deliveries`, `crime_records`, `stop_records`, `feed_payloads`,
`outcome_rules` as Parquet) and returns a DataFrame.  Jobs over the
warehouse open it with `open_warehouse`, which builds and stores the star
once per landing zone (under the session's checkpoint folder) and reuses
it afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstar.operators import releases
from patrolstar.plans import analytics, audit, forecast, outcome_history, quality, reports, resolution, search_effects, stops
from patrolstar.plans.clean import CLEAN_CRIME_COLUMNS, CLEAN_STOP_COLUMNS
from patrolstar.plans.current import CURRENT_STOP_COLUMNS, LATEST_CRIME_COLUMNS
from patrolstar.plans.prepare import Prepared
from patrolstar.plans.marts import publish_marts as write_marts
from patrolstar.plans.refresh import RefreshStore, refresh_all
from patrolstar.plans.staging_store import store_staging as append_staging
from patrolstar.plans.update_cycle import monthly_update_cycle as run_cycle
from patrolstar.plans.warehouse import Warehouse, code_fingerprint, landing_fingerprint, load_warehouse, open_warehouse
from patrolstar.session import digest, scratch_path
from patrolstar.schemas import STAR_TABLES
from patrolstar.sources import staging
from patrolstar.sources.landing import Landing, read_landing


def _prepared(spark: SparkSession, source_dir: str) -> Prepared:
    return Prepared(read_landing(spark, source_dir))


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return open_warehouse(spark, source_dir)


# ------------------------------------------------------------ landing

def stage_crime_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return _prepared(spark, source_dir).staged_crime


def stage_stop_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return _prepared(spark, source_dir).staged_stops


def parse_crime_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return _prepared(spark, source_dir).api_crime


def parse_stop_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return _prepared(spark, source_dir).api_stops


def header_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.header_drift_report(read_landing(spark, source_dir).deliveries)


def clean_crime(spark: SparkSession, source_dir: str) -> DataFrame:
    return _prepared(spark, source_dir).clean_crime.select(*CLEAN_CRIME_COLUMNS)


def clean_stops(spark: SparkSession, source_dir: str) -> DataFrame:
    return _prepared(spark, source_dir).clean_stops.select(*CLEAN_STOP_COLUMNS)


def quarantine_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    if wh.root:
        return spark.read.parquet(f"{wh.root}/quarantine")
    return wh.prepared.quarantine.select("feed", "delivery_id", "payload_id", "reason", "raw")


def current_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return releases.current_deliveries(read_landing(spark, source_dir).deliveries)


def publication_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return releases.publication_lag(read_landing(spark, source_dir).deliveries)


def late_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return releases.late_delivery_report(read_landing(spark, source_dir).deliveries)


# ------------------------------------------------------------ current records

def latest_crime_release(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).latest_crimes.select(*LATEST_CRIME_COLUMNS)


def assign_stop_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).current_stops.select(*CURRENT_STOP_COLUMNS)


def assign_stop_lsoa(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    from patrolstar.plans.current import assign_stop_lsoa as lsoa
    return lsoa(wh.current_stops, wh.stop_areas)


# ------------------------------------------------------------ star

def _table(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return _wh(spark, source_dir)[name]
    job.__name__ = name
    job.__doc__ = f"The stored warehouse table {name}."
    return job


dim_date = _table("dim_date")
dim_location = _table("dim_location")
dim_police_force = _table("dim_police_force")
dim_crime_type = _table("dim_crime_type")
dim_crime_outcome = _table("dim_crime_outcome")
dim_search_outcome = _table("dim_search_outcome")
dim_demographics = _table("dim_demographics")
dim_search_detail = _table("dim_search_detail")
fact_crime_incident = _table("fact_crime_incident")
fact_stop_search = _table("fact_stop_search")


def build_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole load; one row per stored table with its row count."""
    wh = load_warehouse(spark, source_dir)
    counts = dict(wh.sizes)
    for name in STAR_TABLES:
        if name not in counts:
            counts[name] = wh[name].count()
    rows = [(name, int(counts[name])) for name in STAR_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_primary_keys(_wh(spark, source_dir).tables)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_foreign_keys(_wh(spark, source_dir).tables)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_not_null(_wh(spark, source_dir).tables)


def check_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_domains(_wh(spark, source_dir).tables)


# ------------------------------------------------------------ reports

def _star_job(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(_wh(spark, source_dir).tables)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


stops_by_ethnicity = _star_job(reports.stops_by_ethnicity)
justified_rate_by_ethnicity = _star_job(reports.justified_rate_by_ethnicity)
overall_success_rate = _star_job(reports.overall_success_rate)
success_rate_by_area = _star_job(reports.success_rate_by_area)
monthly_activity_as_written = _star_job(reports.monthly_activity_as_written)
monthly_activity = _star_job(reports.monthly_activity)
no_suspect_by_crime_type = _star_job(reports.no_suspect_by_crime_type)

combined_activity = _star_job(analytics.combined_activity)
search_effectiveness_by_force = _star_job(analytics.search_effectiveness_by_force)
search_effectiveness_by_detail = _star_job(analytics.search_effectiveness_by_detail)
search_effectiveness_by_month = _star_job(analytics.search_effectiveness_by_month)
linked_outcome_rate = _star_job(analytics.linked_outcome_rate)
demographic_profile = _star_job(analytics.demographic_profile)
crime_profile_by_type = _star_job(analytics.crime_profile_by_type)
crime_profile_by_area_month = _star_job(analytics.crime_profile_by_area_month)
rising_areas = _star_job(analytics.rising_areas)
crime_stop_association = _star_job(analytics.crime_stop_association)
kpi_rollup = _star_job(analytics.kpi_rollup)
self_vs_officer_ethnicity = _star_job(analytics.self_vs_officer_ethnicity)
outcome_mix_by_object = _star_job(analytics.outcome_mix_by_object)
adjusted_success_by_ethnicity = _star_job(analytics.adjusted_success_by_ethnicity)
search_reason_local_crime = _star_job(analytics.search_reason_local_crime)
top_crime_types_by_area = _star_job(analytics.top_crime_types_by_area)
force_month_over_month = _star_job(analytics.force_month_over_month)
rolling_area_crime_average = _star_job(analytics.rolling_area_crime_average)
unlocated_share = _star_job(analytics.unlocated_share)
approx_distinct_areas_by_force = _star_job(analytics.approx_distinct_areas_by_force)
approx_area_stop_quantiles = _star_job(analytics.approx_area_stop_quantiles)


def area_month_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.area_month_panel(_wh(spark, source_dir).tables).drop("mi")


def joint_increase(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.joint_increase(reports.monthly_activity(_wh(spark, source_dir).tables))


def seasonal_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.seasonal_activity(reports.monthly_activity(_wh(spark, source_dir).tables))


# ------------------------------------------------------------ current stops

def _stops_job(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(_wh(spark, source_dir).current_stops)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


clothing_removal_rate = _stops_job(stops.clothing_removal_rate)
hourly_stop_profile = _stops_job(stops.hourly_stop_profile)
hot_spot_points = _stops_job(stops.hot_spot_points)
duplicate_stop_groups = _stops_job(stops.duplicate_stop_groups)
stops_outside_delivery_month = _stops_job(stops.stops_outside_delivery_month)
stop_time_unknown_share = _stops_job(stops.stop_time_unknown_share)
approx_top_points = _stops_job(stops.approx_top_points)


def area_match_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return stops.area_match_quality(wh.current_stops, wh.stop_areas)


def operation_effectiveness(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return stops.operation_effectiveness(wh.current_stops, wh.landing.outcome_rules)


def forecast_force_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crimes and stops per force forecast one month ahead, with past forecasts beside the true counts."""
    return forecast.forecast_force_activity(analytics.force_month_over_month(_wh(spark, source_dir).tables))


def crimes_around_searches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extra crimes per extra search in an area, from six months before to six months after."""
    return search_effects.crimes_around_searches(analytics.area_month_panel(_wh(spark, source_dir).tables))


def time_to_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated share of crimes resolved within how many months, per crime type."""
    p = _wh(spark, source_dir).prepared
    listed = outcome_history.listed_crimes(outcome_history.crime_snapshots(p.landing.deliveries), p.clean_crime)
    return resolution.time_to_resolution(listed, p.landing.outcome_rules)


# ------------------------------------------------------------ stores

def _folder(spark: SparkSession, kind: str, *key: object) -> str:
    path = scratch_path(spark, kind, digest(*key))
    if path is None:
        raise ValueError("this job keeps state; set spark.checkpoint.dir to a shared folder")
    return path


def publish_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the dashboard marts beside the stored star; rows per mart."""
    wh = _wh(spark, source_dir)
    return write_marts(spark, wh.tables, f"{wh.root}/marts")


def store_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append every not-yet-stored delivery to the staging store of this
    landing zone; rows per stored release."""
    landing = read_landing(spark, source_dir)
    folder = _folder(spark, "staging", landing.source, code_fingerprint())
    return append_staging(spark, landing, folder)


def _refreshed_store(spark: SparkSession, source_dir: str) -> RefreshStore:
    """The store to which every delivery of the landing zone, as its files are
    now, was applied in arrival order.  Deliveries applied before change
    nothing, so jobs share it and a run that was stopped is continued."""
    landing = read_landing(spark, source_dir)
    store = RefreshStore(spark, _folder(spark, "refresh", landing_fingerprint(spark, source_dir)))
    refresh_all(spark, landing, store)
    return store


def refresh_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every delivery, in arrival order, through incremental refreshes;
    final rows per fact partition."""
    return _refreshed_store(spark, source_dir).partition_sizes()


def monthly_update_cycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply each month's arrivals to a stored warehouse and republish the dashboard marts
    from it; the figures published each month."""
    landing = read_landing(spark, source_dir)
    store = RefreshStore(spark, _folder(spark, "monthly", landing_fingerprint(spark, source_dir)))
    return run_cycle(spark, landing, store)


def partition_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which delivery last rewrote each fact partition of the refreshed store, and when it arrived."""
    return _refreshed_store(spark, source_dir).partition_history()


def crime_outcome_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every crime's outcomes over all releases, with the releases between which each was
    valid.  The stored history is extended with the releases that it lacks."""
    p = _wh(spark, source_dir).prepared
    folder = _folder(spark, "outcome_history", p.landing.source, code_fingerprint())
    return outcome_history.extend_outcome_history(spark, p.landing.deliveries, p.clean_crime, folder)


def surrogate_key_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension keys as loads in arrival order assign them."""
    from patrolstar.plans.key_history import surrogate_key_history as history
    p = _wh(spark, source_dir).prepared
    return history(p.landing.deliveries, p.clean_crime, p.clean_stops)


def ingest_new_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream newly arrived manifest rows into the store; one row per delivery with
    whether it is the current one of its feed, force and month."""
    from patrolstar.streaming.ingest import ingest_new_deliveries as ingest
    landing = read_landing(spark, source_dir)
    folder = _stream_folder(spark, "ingest", landing)
    return ingest(spark, landing, RefreshStore(spark, f"{folder}/store"), f"{folder}/checkpoint")


def _stream_folder(spark: SparkSession, kind: str, landing: Landing) -> str:
    """Where a stream over a landing zone keeps its progress and results: the
    same at every call, so a later run goes on where the last one stopped."""
    return _folder(spark, kind, landing.source, code_fingerprint())


def stream_stop_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current stops per force and month, from the deliveries as they arrive."""
    from patrolstar.streaming import monitors
    landing = read_landing(spark, source_dir)
    return monitors.stream_stop_counts(spark, landing, _stream_folder(spark, "stop_counts", landing))


def stream_reject_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected rows per delivery and reason, from the deliveries as they arrive."""
    from patrolstar.streaming import monitors
    landing = read_landing(spark, source_dir)
    return monitors.stream_reject_monitor(spark, landing, _stream_folder(spark, "reject_monitor", landing))


def stream_latest_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest outcome per crime ID, from the deliveries as they arrive."""
    from patrolstar.streaming import monitors
    landing = read_landing(spark, source_dir)
    return monitors.stream_latest_outcomes(spark, landing, _stream_folder(spark, "latest_outcomes", landing))


# ------------------------------------------------------------ audits

def delivery_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _wh(spark, source_dir).prepared
    return audit.delivery_audit(p.landing.deliveries, p.status, p.clean_crime, p.clean_stops,
                                p.bad_pages)


def reconcile_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    p = wh.prepared
    return audit.reconcile_counts(p.status, p.clean_crime, p.clean_stops,
                                  wh["fact_crime_incident"], wh["fact_stop_search"])


def crime_outcome_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _wh(spark, source_dir).prepared
    return audit.crime_outcome_transitions(p.landing.deliveries, p.clean_crime)


def release_revision_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _wh(spark, source_dir).prepared
    return audit.release_revision_summary(p.landing.deliveries, p.clean_crime)


def cross_border_crimes(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _prepared(spark, source_dir)
    return audit.cross_border_crimes(p.staged_crime, p.current)


def area_name_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.area_name_changes(_wh(spark, source_dir).prepared.clean_crime)


def area_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.area_consistency(_wh(spark, source_dir).latest_crimes)


__all__ = [name for name in dir() if not name.startswith("_") and name not in {
    "DataFrame", "SparkSession", "F", "annotations", "releases", "analytics", "audit", "forecast",
    "outcome_history", "quality", "reports", "resolution", "search_effects", "stops", "staging", "Prepared", "Warehouse", "open_warehouse", "load_warehouse",
    "read_landing", "landing_fingerprint", "Landing", "write_marts", "RefreshStore", "refresh_all", "run_cycle", "append_staging",
    "code_fingerprint", "digest", "scratch_path", "STAR_TABLES", "CLEAN_CRIME_COLUMNS",
    "CLEAN_STOP_COLUMNS", "CURRENT_STOP_COLUMNS", "LATEST_CRIME_COLUMNS"}]
