"""Building, storing and opening the warehouse.

`build_star` runs the whole load over a landing zone:

1. staging: every delivery's rows are staged, parsed and cleaned once and
   written as Parquet (rejected rows included, with their reason);
2. current records: the crimes of the current releases (one per ID) and
   the current stops with their IDs, written once;
3. stop areas, then the eight dimensions, each written and counted;
4. both facts, partitioned by year_month and force;
5. the quarantine of rejected rows and unreadable pages;
6. the four constraint checks; a blocking violation stops the build before
   it is marked complete.

Each stage reads the previous one's written output, which cuts lineage: a
lost executor recomputes only its own stage.  Every build writes into its
own folder and is published by a completion marker written last, so
concurrent builders never overwrite each other and readers only ever see
complete builds.

`open_warehouse` returns the stored tables of a landing zone, building them
first when no complete build of its present files exists.  Stores live under
the cluster's checkpoint folder, `spark.checkpoint.dir`, which must be set.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from patrolstar.functions.hashing import pack_hex, unpack_hex
from patrolstar.plans import clean as clean_plans
from patrolstar.plans import quality, star
from patrolstar.plans.prepare import Prepared
from patrolstar.schemas import DIMENSIONS, FACTS, STAR_SCHEMAS, key_column
from patrolstar.session import digest, scratch_path
from patrolstar.sources.landing import LANDING_TABLES, Landing, read_landing

WORK_TABLES = ["latest_crimes", "current_stops", "stop_areas"]


class ConstraintViolation(RuntimeError):
    """Raised when a built star fails a blocking constraint check."""


class Warehouse:
    """Tables of one built warehouse plus the landing zone it came from."""

    def __init__(self, landing: Landing, tables: dict[str, DataFrame],
                 work: dict[str, DataFrame], prepared: Prepared,
                 root: str | None = None, sizes: dict[str, int] | None = None):
        self.landing = landing
        self.tables = tables
        self.work = work
        self.prepared = prepared
        self.root = root
        self.sizes = sizes or {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @property
    def latest_crimes(self) -> DataFrame:
        return self.work["latest_crimes"]

    @property
    def current_stops(self) -> DataFrame:
        return self.work["current_stops"]

    @property
    def stop_areas(self) -> DataFrame:
        return self.work["stop_areas"]

    def register_views(self) -> None:
        for name, df in self.tables.items():
            df.createOrReplaceTempView(name)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Columns of a star table in declared order and types."""
    schema = STAR_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    # Identifiers are hex digits, which this compression halves.
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _stored(spark: SparkSession, df: DataFrame, path: str,
            partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` and return the written table."""
    _write(df, path, partition_by)
    return spark.read.parquet(path)


def write_facts(fact: DataFrame, name: str, path: str) -> None:
    """A fact table partitioned by year_month (yyyyMM of the date key, a
    storage-only column) and force.  The rebalance lets adaptive execution
    split a dominant partition and merge small ones before writing."""
    out = conform(fact, name).withColumn("year_month", F.floor(F.col("date_key") / 100).cast("int"))
    key = key_column(name)
    moved = pack_hex(out, key).hint("rebalance", "year_month", "police_force_key")
    _write(unpack_hex(moved, key).select(*out.columns), path, ["year_month", "police_force_key"])


def read_fact(spark: SparkSession, path: str, table: str) -> DataFrame:
    return conform(spark.read.parquet(path), table)


def _with_stored(prepared: Prepared, **frames: DataFrame) -> Prepared:
    """A Prepared whose named intermediate tables are replaced by stored ones."""
    for name, df in frames.items():
        prepared.__dict__[name] = df
    return prepared


def build_star(spark: SparkSession, landing: Landing, root: str,
               max_m: float = 250.0) -> Warehouse:
    """Run the whole load into a new build under `root`.

    Raises ConstraintViolation, before the build is marked complete, when a
    blocking check fails.
    """
    build_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"  # the newest sorts last
    base = f"{root}/builds/{build_id}"
    prepared = Prepared(landing, max_m)
    # 1. Staging, cleaned once.
    staged_crime = _stored(spark, prepared.clean_crime, f"{base}/staging/crime")
    staged_stops = _stored(spark, prepared.clean_stops, f"{base}/staging/stops")
    bad = _stored(spark, prepared.bad_pages, f"{base}/staging/bad_pages")
    prepared = _with_stored(Prepared(landing, max_m), clean_crime=staged_crime,
                            clean_stops=staged_stops, bad_pages=bad)
    # 2. Current records.
    work = {"latest_crimes": _stored(spark, prepared.latest_crimes, f"{base}/work/latest_crimes"),
            "current_stops": _stored(spark, prepared.current_stops, f"{base}/work/current_stops")}
    prepared = _with_stored(prepared, **work)
    # 3. Stop areas and dimensions.
    work["stop_areas"] = _stored(spark, prepared.stop_areas, f"{base}/work/stop_areas")
    prepared = _with_stored(prepared, stop_areas=work["stop_areas"])
    # The locations of stops are needed twice and written once.
    stop_members = _stored(spark, star.stop_location_members(work["current_stops"], work["stop_areas"]),
                           f"{base}/work/stop_members")
    dims_plan = star.build_dimensions(work["latest_crimes"], work["current_stops"],
                                      work["stop_areas"], landing.outcome_rules, stop_members=stop_members)
    dims, sizes = {}, {}
    for name in DIMENSIONS:
        dims[name] = _stored(spark, conform(dims_plan[name], name), f"{base}/star/{name}")
        sizes[name] = dims[name].count()
    # 4. Facts; the stop coordinate to location map is written once.
    loc_map = _stored(spark, star.stop_location_keys(stop_members, dims["dim_location"]),
                      f"{base}/work/stop_location_keys")
    facts = {
        "fact_crime_incident": star.fact_crime_incident(work["latest_crimes"], dims, sizes),
        "fact_stop_search": star.fact_stop_search(work["current_stops"], work["stop_areas"],
                                                  dims, sizes, loc_map),
    }
    stored = dict(dims)
    for name in FACTS:
        write_facts(facts[name], name, f"{base}/star/{name}")
        stored[name] = read_fact(spark, f"{base}/star/{name}", name)
    # 5. Quarantine, from the stored staging tables.
    _write(clean_plans.quarantine_rejects(staged_crime, staged_stops, bad), f"{base}/quarantine")
    # 6. Checks gate publishing.
    checks = _stored(spark, quality.all_checks(stored, sizes), f"{base}/checks")
    blocking = quality.blocking_violations(checks).collect()
    if blocking:
        raise ConstraintViolation(
            "; ".join(f"{r.table_name} {r.rule}: {r.violations}" for r in blocking))
    for name in FACTS:
        sizes[name] = stored[name].count()
    marker = json.dumps({"build": build_id, "counts": sizes})
    spark.createDataFrame([(marker,)], "marker string").coalesce(1).write.mode("overwrite") \
        .text(f"{root}/_complete/{build_id}")
    wh = Warehouse(landing, stored, work, prepared, base, sizes)
    wh.register_views()
    return wh


def completed_build(spark: SparkSession, root: str) -> dict | None:
    """The newest complete build under `root` ({'build', 'counts'}), or None."""
    try:
        rows = spark.read.text(f"{root}/_complete/*").collect()
    except AnalysisException:
        return None
    markers = [json.loads(r[0]) for r in rows if r[0]]
    return max(markers, key=lambda m: m["build"]) if markers else None


def load_star(spark: SparkSession, landing: Landing, root: str, build_id: str,
              counts: dict[str, int] | None = None, max_m: float = 250.0) -> Warehouse:
    """Open a completed build."""
    base = f"{root}/builds/{build_id}"
    tables = {name: spark.read.parquet(f"{base}/star/{name}") for name in DIMENSIONS}
    for name in FACTS:
        tables[name] = read_fact(spark, f"{base}/star/{name}", name)
    work = {name: spark.read.parquet(f"{base}/work/{name}") for name in WORK_TABLES}
    prepared = _with_stored(
        Prepared(landing, max_m), **work,
        clean_crime=spark.read.parquet(f"{base}/staging/crime"),
        clean_stops=spark.read.parquet(f"{base}/staging/stops"),
        bad_pages=spark.read.parquet(f"{base}/staging/bad_pages"))
    wh = Warehouse(landing, tables, work, prepared, base, counts)
    wh.register_views()
    return wh


@lru_cache(maxsize=1)
def code_fingerprint() -> str:
    """Digest of the library's own source, so a changed pipeline never
    reuses a store built by an older one."""
    pkg = Path(__file__).resolve().parents[1]
    h = hashlib.sha1()
    for path in sorted(pkg.rglob("*")):
        if path.suffix in {".py", ".sql"}:
            h.update(path.relative_to(pkg).as_posix().encode())
            h.update(path.read_bytes())
    return h.hexdigest()[:12]


def landing_fingerprint(spark: SparkSession, source_dir: str) -> str:
    """Changes whenever a file of the landing tables is added, removed or
    rewritten, or the code that builds from them changes.  Only the files'
    names, sizes and times are looked at."""
    tables = ",".join(LANDING_TABLES)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(f"{source_dir.rstrip('/')}/{{{tables}}}.parquet"))
    row = files.agg(F.count(F.lit(1)), F.sum("length"),
                    F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return digest(source_dir.rstrip("/"), code_fingerprint(), *row)


_OPEN: dict[tuple[str, str], tuple[str, Warehouse]] = {}


def store_root(spark: SparkSession, fingerprint: str) -> str:
    """Folder of the builds from one state of a landing zone."""
    root = scratch_path(spark, "stores", fingerprint)
    if root is None:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root


def load_warehouse(spark: SparkSession, source_dir: str, max_m: float = 250.0) -> Warehouse:
    """Run the whole load, also when a build of the same files exists."""
    fingerprint = landing_fingerprint(spark, source_dir)
    wh = build_star(spark, read_landing(spark, source_dir), store_root(spark, fingerprint), max_m)
    _OPEN[(spark.sparkContext.applicationId, source_dir.rstrip("/"))] = fingerprint, wh
    return wh


def open_warehouse(spark: SparkSession, source_dir: str, max_m: float = 250.0) -> Warehouse:
    """The warehouse of the landing zone as its files are now, built if needed."""
    session_key = (spark.sparkContext.applicationId, source_dir.rstrip("/"))
    fingerprint = landing_fingerprint(spark, source_dir)
    known, wh = _OPEN.get(session_key, (None, None))
    if known == fingerprint:
        return wh
    root = store_root(spark, fingerprint)
    done = completed_build(spark, root)
    if done is None:
        return load_warehouse(spark, source_dir, max_m)
    wh = load_star(spark, read_landing(spark, source_dir), root, done["build"], done["counts"], max_m)
    _OPEN[session_key] = fingerprint, wh
    return wh
