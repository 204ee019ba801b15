"""Building, checking, publishing and refreshing the arrivals warehouse.

Lifecycle of a build: read and validate the delivery, set rejected rows aside with their
reasons, write the dimensions and then the fact (partitioned by filing year and month) to
a new build folder, check the staged tables (keys, non-empty reports), and only then point
a new version of the star is published that lies there. A failed check raises before that. All
seven tables of a version appear together (see ``sources.versions``), and earlier versions stay
readable. A rerun writes a new folder: it replaces, never appends.

A refresh rebuilds only the filing months present in a new delivery. They too are written to
a new folder and checked before a version takes them from there; other months' files are
untouched, and dimension members keep their ids. Of two refreshes that overlap, the one that
would publish second is refused.

For tools that only know table names, the catalog tables are then pointed at the version, one by one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starforge.functions import epoch_days_to_date, to_bigint, to_int
from starforge.operators.aggregate import COUNT, count_by
from starforge.operators.cleaning import rejected_rows
from starforge.operators.keys import extend_keys
from starforge.operators.lookup import check_lookups, checked_broadcast, held, key_filter, not_held
from starforge.operators.quality import (
    CheckFailed,
    check_foreign_keys,
    check_primary_keys,
    check_row_ids,
    raise_on_failure,
    row_counts,
)
from starforge.plans.dimensions import dim_time
from starforge.plans.fact import FACT_COLUMNS, Dimensions, conformed_key, fact_arrivals
from starforge.plans.inputs import (
    ARRIVAL_COLUMNS,
    COUNTRY_LIST_SQL,
    PORT_LIST_SQL,
    RESIDENT_ARRIVALS_SQL,
    STATE_TOTALS_SQL,
    VALID_ARRIVALS_SQL,
    Inputs,
    arrival_rules,
    port_list,
    read_inputs,
    read_raw,
    valid_arrivals,
    with_sql,
)
from starforge.plans.reports import (
    VISITORS_BY_COUNTRY_SQL,
    VISITORS_BY_PORT_SQL,
    VISITORS_BY_REGION_QUARTER_SQL,
    VISITORS_BY_REGION_SQL,
    VISITORS_BY_STATE_SQL,
    WAREHOUSE_REPORTS,
    report_presence,
)
from starforge.plans.star import (
    NATURAL_KEYS,
    TABLES,
    Star,
    build_dimensions,
    build_star,
    read_dimensions,
    read_star,
)
from starforge.session import scratch_dir
from starforge.sources.catalog import partition_names, publish_partitions, publish_table, register_views
from starforge.sources.sinks import write_parquet
from starforge.sources.versions import latest_version, publish_version, read_parts, version_locations

PERIOD = ["i94yr", "i94mon"]
DIMENSION_TABLES = [t for t in TABLES if t != "fact_arrivals"]
# The fact is stored with the raw codes that its keys come from, so that it can be keyed anew.
STORED_FACT_COLUMNS = [*FACT_COLUMNS[:-2], "i94cit", "i94res", "i94port", "i94addr", *FACT_COLUMNS[-2:]]
# Months whose records a merge copies at a time: one alone may have too few files to keep a cluster busy.
MONTHS_AT_ONCE = 8

COUNTS_SCHEMA = StructType(
    [StructField("table_name", StringType(), False), StructField("row_count", LongType(), False)]
)


@dataclass(frozen=True)
class Warehouse:
    """Where a warehouse lives: build folders under ``root``, tables in ``database``."""

    root: str
    database: str = "arrivals_dw"

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def new_build(self) -> str:
        return f"{self.root.rstrip('/')}/builds/{uuid.uuid4().hex}"


def staged_checks(spark: SparkSession, star: Star) -> DataFrame:
    """Checks a staged build must pass, one row each with ``passed``.

    Ids of all tables and natural keys of dimensions: unique and never NULL. Reports: each of the five
    would return a row, tested by existence rather than by computing the reports.
    """
    dims = {name: df for name, df in star.tables().items() if name != "fact_arrivals"}
    keys = {f"{name}.id": (df, "id") for name, df in dims.items()}
    keys.update({f"{name}.{NATURAL_KEYS[name]}": (df, NATURAL_KEYS[name]) for name, df in dims.items()})
    key_rows = check_primary_keys(keys).select(F.col("table_name").alias("check_name"), "passed")
    fact_ids = check_row_ids(star.fact, "fact_arrivals.id")
    return key_rows.unionByName(fact_ids).unionByName(report_presence(star))


def build_warehouse(spark: SparkSession, inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Build, check and publish the star; returns (table_name, row_count written).

    Rejected arrival rows are written beside the build with their reasons. Raises
    ``CheckFailed`` (publishing nothing) when a staged check fails, and ``VersionConflict`` when another
    build or refresh has published meanwhile.
    """
    start, build = latest_version(spark, warehouse.database), warehouse.new_build()
    paths = {name: f"{build}/{name}" for name in TABLES}
    counts: dict[str, int] = {}
    schemas = {}

    rejected = rejected_rows(inputs.arrivals.select(*ARRIVAL_COLUMNS), arrival_rules())
    write_parquet(rejected, f"{build}/rejected_arrivals", partition_by=PERIOD)

    dims = build_dimensions(spark, inputs, check=False)
    for name, df in {
        "dim_country": dims.country,
        "dim_port": dims.port,
        "dim_state": dims.state,
        "dim_time": dims.time,
        "dim_entry_mode": dims.entry_mode,
        "dim_visa_category": dims.visa_category,
    }.items():
        counts[name] = write_parquet(df, paths[name])
        schemas[name] = df.schema

    stored = read_dimensions(spark, paths, schemas=schemas)
    fact = fact_arrivals(inputs.arrivals, inputs.country_codes, inputs.port_codes, stored, STORED_FACT_COLUMNS)
    counts["fact_arrivals"] = write_parquet(fact, paths["fact_arrivals"], partition_by=PERIOD)
    schemas["fact_arrivals"] = fact.schema

    staged = read_star(spark, paths, schemas=schemas)
    raise_on_failure(staged_checks(spark, staged), "check_name")

    tables = {name: {"": path} for name, path in paths.items()}
    tables["fact_arrivals"] = {part: f"{paths['fact_arrivals']}/{part}" for part in partition_names(staged.fact, PERIOD)}
    publish_version(spark, warehouse.database, f"{build}/version", tables, start)
    for name in TABLES:
        publish_table(spark, warehouse.table(name), paths[name], PERIOD if name == "fact_arrivals" else None)
    rows = [(name, counts[name]) for name in TABLES]
    return spark.createDataFrame(rows, COUNTS_SCHEMA)


def stored_fact(spark: SparkSession, warehouse: Warehouse, version: int | None = None) -> DataFrame:
    """The fact of a version (default the latest) with its raw codes."""
    parts = version_locations(spark, warehouse.database, version or latest_version(spark, warehouse.database))
    return read_parts(spark, parts["fact_arrivals"]).select(*STORED_FACT_COLUMNS)


def published_star(spark: SparkSession, warehouse: Warehouse, version: int | None = None) -> Star:
    """The star of a version, by default the latest. All its tables belong together."""
    parts = version_locations(spark, warehouse.database, version or latest_version(spark, warehouse.database))
    t = {name: read_parts(spark, parts[name]) for name in TABLES}
    return Star(
        stored_fact=t["fact_arrivals"].select(*FACT_COLUMNS),
        dims=Dimensions(
            country=t["dim_country"], port=t["dim_port"], state=t["dim_state"], time=t["dim_time"],
            entry_mode=t["dim_entry_mode"], visa_category=t["dim_visa_category"], checked=True,
        ),
    )


def published_counts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """(table_name, row_count) of every published table."""
    return row_counts(published_star(spark, warehouse).tables())


def filing_months(rows: DataFrame) -> list[tuple[int, int]]:
    """The filing months (year, month) that ``rows`` fall in; a handful, however many the rows."""
    found = rows.select(*[to_int(c).alias(c) for c in PERIOD]).distinct().collect()
    return sorted((r["i94yr"], r["i94mon"]) for r in found)


def in_months(months: list[tuple[int, int]]) -> Column:
    """Whether a row is filed in one of ``months``, compared with literals so that scans skip data."""
    year, month = (F.col(c) for c in PERIOD)
    hits = [(year >= y) & (year < y + 1) & (month >= m) & (month < m + 1) for y, m in months]
    return reduce(lambda a, b: a | b, hits, F.lit(False))


def month_partitions(months: list[tuple[int, int]]) -> set[str]:
    return {f"i94yr={y}/i94mon={m}" for y, m in months}


def _publish_changes(
    spark: SparkSession, warehouse: Warehouse, start: int, dimensions: dict[str, DataFrame],
    months: list[tuple[int, int]], rebuild: Callable[[Dimensions], DataFrame],
) -> None:
    """Store changed ``dimensions`` and the fact ``months`` that ``rebuild`` gives for them in a new folder,
    check them, and publish the version after ``start`` with them in place of the old ones."""
    build, tables = warehouse.new_build(), version_locations(spark, warehouse.database, start)
    for name, df in dimensions.items():
        write_parquet(df, f"{build}/{name}")
        tables[name] = {"": f"{build}/{name}"}
    if months:
        path, scope = f"{build}/fact_arrivals", month_partitions(months)
        fact = rebuild(read_dimensions(spark, {name: tables[name][""] for name in DIMENSION_TABLES}))
        write_parquet(fact, path, partition_by=PERIOD)
        rebuilt = spark.read.schema(fact.schema).parquet(path)
        raise_on_failure(check_row_ids(rebuilt, "fact_arrivals.id"), "check_name")
        kept = {part: place for part, place in tables["fact_arrivals"].items() if part not in scope}
        tables["fact_arrivals"] = kept | {part: f"{path}/{part}" for part in partition_names(rebuilt, PERIOD)}
    publish_version(spark, warehouse.database, f"{build}/version", tables, start)
    for name in dimensions:
        publish_table(spark, warehouse.table(name), f"{build}/{name}")
    if months:
        publish_partitions(spark, warehouse.table("fact_arrivals"), rebuilt, path, PERIOD, scope)


def refresh_periods(spark: SparkSession, warehouse: Warehouse, delivery: Inputs, periods: DataFrame) -> None:
    """Rebuild the filing periods listed in ``periods`` (i94yr, i94mon) from ``delivery``.

    ``delivery.arrivals`` must hold every record of those periods (old and new). Only those
    fact partitions are replaced; one left without valid records goes. Dimension members keep
    their ids and take changed attributes; new lookup members are numbered after the current
    maximum; days first seen are added to ``dim_time``. A failed check publishes nothing, nor does a
    refresh that another one has overtaken (``VersionConflict``): repeat it then.
    """
    start, months = latest_version(spark, warehouse.database), filing_months(periods)
    current = published_star(spark, warehouse, start).dims
    rows = delivery.arrivals.where(in_months(months))
    fresh = build_dimensions(spark, replace(delivery, arrivals=rows), check=False)
    state_key = ["state_province_code", "state"]
    dimensions = {
        "dim_country": extend_keys(current.country, fresh.country.drop("id"), ["country_code"], ["country_code"]),
        "dim_port": extend_keys(current.port, fresh.port.drop("id"), ["code"], ["code"]),
        "dim_state": extend_keys(current.state, fresh.state.drop("id"), state_key, state_key),
        "dim_time": current.time.unionByName(
            dim_time(valid_arrivals(rows)).join(current.time.select("id"), "id", "left_anti")
        ),
    }

    def rebuild(dims: Dimensions) -> DataFrame:
        return fact_arrivals(rows, delivery.country_codes, delivery.port_codes, dims, STORED_FACT_COLUMNS)

    _publish_changes(spark, warehouse, start, dimensions, months, rebuild)


def correct_ports(spark: SparkSession, warehouse: Warehouse, port_codes: DataFrame) -> DataFrame:
    """Apply the corrected port lookup ``port_codes`` to the published warehouse.

    Known ports keep their ids and take the corrected location and state; ports not known before
    are numbered after the current maximum, and the filing months with arrivals at them are
    written anew with their keys, from the codes stored with the fact: its rows and their ids stay. A repeated port code raises, and a
    correction that changes nothing publishes nothing.

    Returns each port of the lookup: code, location, state, change (new, changed or unchanged)
    and visitor_count, its arrivals in the published fact.
    """
    corrected = port_list(port_codes).drop("line_no")
    check_lookups({"port_codes": (corrected, "code")})
    start = latest_version(spark, warehouse.database)
    current = published_star(spark, warehouse, start).dims.port
    before = current.select("code", F.struct("location", "state").alias("before"))
    change = (
        F.when(F.col("before").isNull(), "new")
        .when(F.col("before") != F.struct("location", "state"), "changed")
        .otherwise("unchanged")
    )
    path = f"{warehouse.new_build()}/port_changes"
    write_parquet(corrected.join(before, "code", "left").select("code", "location", "state", change.alias("change")), path)
    changes = spark.read.parquet(path)
    if not changes.where("change <> 'unchanged'").isEmpty():
        new = changes.where("change = 'new'").select(F.col("code").alias("i94port"))
        fact = stored_fact(spark, warehouse, start)
        months = filing_months(fact.join(checked_broadcast(new), "i94port", "left_semi"))
        rows = fact.where(in_months(months)).drop("port_of_entry_id")
        _publish_changes(
            spark, warehouse, start, {"dim_port": extend_keys(current, corrected, ["code"], ["code"])}, months,
            lambda dims: conformed_key(rows, dims, "port_of_entry_id").select(*STORED_FACT_COLUMNS),
        )
    published = published_star(spark, warehouse)
    visits = count_by(published.fact, ["port_of_entry_id"]).withColumnRenamed("port_of_entry_id", "id")
    counted = changes.join(published.dims.port.select("id", "code"), "code").join(visits, "id", "left")
    return counted.select("code", "location", "state", "change", F.coalesce(COUNT, F.lit(0)).alias(COUNT))


# Winner order among versions of one record, most significant first (NULL and NaN lowest).
MERGE_ORDER = ["dtadfile", "_update", "depdate", "arrdate", "gender", "matflag", "i94yr", "i94mon"]


def merge_updates(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``current`` records: one row per record number (cicid).

    The winner has the greatest ``dtadfile``, then comes from ``updates``, then has the greater
    ``depdate``; remaining ties go to the greater ``arrdate``, ``gender``, ``matflag``, ``i94yr``,
    ``i94mon`` (NULL and NaN lowest), so the choice is repeatable. A grouped ``max`` over (order
    fields, row) is combined map-side, so a record number repeated very often is reduced before
    the shuffle. ``from_resent`` tells the records that some update brought; columns only
    ``updates`` has are NULL on old rows.
    """
    if "from_resent" not in current.columns:
        current = current.withColumn("from_resent", F.lit(False))
    both = current.withColumn("_update", F.lit(False)).unionByName(
        updates.withColumns({"from_resent": F.lit(True), "_update": F.lit(True)}), allowMissingColumns=True
    )
    numbers = {name for name, kind in both.dtypes if kind == "double"}
    order = [F.nanvl(F.col(c), F.lit(None).cast("double")) if c in numbers else F.col(c) for c in MERGE_ORDER]
    ranked = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        F.struct(*[F.col(c) for c in both.columns if c != "_update"]).alias("row"),
    )
    won = both.groupBy(to_bigint("cicid").alias("_cicid")).agg(F.max(ranked).alias("w"))
    return won.select("w.row.*")


def merged_view(merged: DataFrame) -> DataFrame:
    """Valid merged records in the published shape of the merge job."""
    return valid_arrivals(merged).select(
        to_bigint("cicid").alias("cicid"),
        to_int("i94yr").alias("i94yr"),
        to_int("i94mon").alias("i94mon"),
        epoch_days_to_date("arrdate").alias("arrival_date"),
        epoch_days_to_date("depdate").alias("departure_date"),
        "dtadfile",
        "matflag",
        "from_resent",
    )


# ---- jobs over the raw tables of a folder -------------------------------------------------


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    root = scratch_dir(spark, label)
    return Warehouse(root=root, database=f"{label}_{uuid.uuid4().hex[:8]}")


def run_build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_warehouse(spark, read_inputs(spark, source_dir), _warehouse(spark, "warehouse"))


def run_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build twice into one warehouse; the second build replaces the first."""
    wh = _warehouse(spark, "refresh")
    inputs = read_inputs(spark, source_dir)
    build_warehouse(spark, inputs, wh)
    build_warehouse(spark, inputs, wh)
    return published_counts(spark, wh)


def run_refresh_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build from ``arrivals``, then refresh every filing month re-sent in ``arrivals_resent``."""
    wh = _warehouse(spark, "period")
    inputs = read_inputs(spark, source_dir)
    build_warehouse(spark, inputs, wh)
    resent = read_raw(spark, source_dir, "arrivals_resent")
    delivery = Inputs(
        inputs.arrivals.select(*ARRIVAL_COLUMNS).unionByName(resent.select(*ARRIVAL_COLUMNS)),
        inputs.country_codes, inputs.port_codes, inputs.city_demographics,
    )
    refresh_periods(spark, wh, delivery, resent)
    fact = spark.table(wh.table("fact_arrivals"))
    return fact.groupBy("i94yr", "i94mon").agg(F.count(F.lit(1)).alias("arrival_rows"))


def by_period(records: DataFrame) -> DataFrame:
    """Records with whole-number filing periods, as tables partitioned by them need."""
    return records.withColumns({c: to_int(c) for c in PERIOD})


def _stored_filter(spark: SparkSession, build: str, numbers: DataFrame) -> DataFrame:
    """The filter of the record numbers ``_cicid`` in ``numbers``, kept in ``build`` so that it is worked out once."""
    write_parquet(key_filter(numbers, F.col("_cicid")), f"{build}/numbers")
    return spark.read.parquet(f"{build}/numbers")


def store_records(spark: SparkSession, warehouse: Warehouse, records: DataFrame) -> str:
    """Publish the latest version of each record as a table partitioned by filing period; returns its name.

    Only records whose number occurs more than once are compared with each other.
    """
    build, table, records = warehouse.new_build(), warehouse.table("records"), by_period(records)
    number = to_bigint("cicid")
    repeated = _stored_filter(spark, build, records.groupBy(number.alias("_cicid")).count().where("count > 1"))
    latest = merge_updates(held(records, number, repeated), records.limit(0))
    single = not_held(records, number, repeated).withColumn("from_resent", F.lit(False))
    write_parquet(single.unionByName(latest), f"{build}/records", partition_by=PERIOD)
    publish_table(spark, table, f"{build}/records", PERIOD)
    return table


def merge_into(spark: SparkSession, warehouse: Warehouse, updates: DataFrame) -> None:
    """Upsert ``updates`` into the warehouse's ``records`` table.

    Only the filing periods holding an updated record number (before or after the update) are
    written anew; a period that loses its last record leaves the table. Their records without an
    update are copied month by month, without a shuffle. Merging the same delivery again changes no record.
    """
    build, table, updates = warehouse.new_build(), warehouse.table("records"), by_period(updates)
    stored, number = spark.table(table), to_bigint("cicid")
    touched = updates.select(number.alias("_cicid")).distinct()
    updated = _stored_filter(spark, build, touched)
    hit = held(stored, number, updated).join(touched, number == F.col("_cicid"), "left_semi")
    months = filing_months(hit.select(*PERIOD).unionByName(updates.select(*PERIOD)))
    path = f"{build}/records"
    merged = merge_updates(held(stored.where(in_months(months)), number, updated), updates)
    write_parquet(merged, path, partition_by=PERIOD)

    def copy_others(month: tuple[int, int]) -> None:
        kept = not_held(stored.where(in_months([month])), number, updated).to(merged.schema).drop(*PERIOD)
        write_parquet(kept, f"{path}/{month_partitions([month]).pop()}", mode="append")

    with ThreadPoolExecutor(MONTHS_AT_ONCE) as pool:
        list(pool.map(copy_others, months))
    rewritten = spark.read.schema(merged.schema).parquet(path)
    publish_partitions(spark, table, rewritten, path, PERIOD, month_partitions(months))


def run_merge_arrival_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the original delivery as records, merge the resent delivery into them, and
    return the valid merged records."""
    wh = _warehouse(spark, "records")
    base = read_raw(spark, source_dir, "arrivals").select(
        *ARRIVAL_COLUMNS, F.lit(None).cast("double").alias("validres"), F.lit(None).cast("double").alias("delete_dup")
    )
    table = store_records(spark, wh, base)
    merge_into(spark, wh, read_raw(spark, source_dir, "arrivals_resent"))
    return merged_view(spark.table(table))


# Column that names what each warehouse report counts.
REPORT_LABELS = {
    "visitors_by_country": "country_name",
    "visitors_by_region": "region",
    "visitors_by_state": "state",
    "visitors_by_region_quarter": "region",
    "visitors_by_port": "location",
}


def refresh_dashboard(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Run the warehouse reports over the published star and publish each as a table of its name.

    Raises ``CheckFailed`` and leaves the last run's tables if any report is empty. Returns all of
    them as one table: report, label, quarter (NULL where the report has none), visitor_count.
    """
    star, build = published_star(spark, warehouse), warehouse.new_build()
    counts = {name: write_parquet(report(star), f"{build}/{name}") for name, report in WAREHOUSE_REPORTS.items()}
    empty = [name for name, rows in counts.items() if not rows]
    if empty:
        raise CheckFailed(f"empty reports: {', '.join(empty)}")
    parts = []
    for name, label in REPORT_LABELS.items():
        publish_table(spark, warehouse.table(name), f"{build}/{name}")
        stored = spark.table(warehouse.table(name))
        quarter = F.col("quarter") if "quarter" in stored.columns else F.lit(None)
        rows = stored.select(F.lit(name).alias("report"), F.col(label).alias("label"), quarter.cast("int").alias("quarter"), COUNT)
        parts.append(rows.groupBy("report", "label", "quarter").agg(F.sum(COUNT).alias(COUNT)))
    return reduce(DataFrame.unionByName, parts)


def member_visits(star: Star) -> DataFrame:
    """Each country, port and state of the star with its visitors: table_name, code, name, visitor_count.

    Countries count by residence. Members without visitors have 0.
    """
    members = [
        ("dim_country", star.dims.country, "country_code", "country_name", "country_of_residence_id"),
        ("dim_port", star.dims.port, "code", "location", "port_of_entry_id"),
        ("dim_state", star.dims.state, "state_province_code", "state", "destination_state_id"),
    ]
    parts = [
        dim.join(count_by(star.fact_with([key]), [key]), F.col("id") == F.col(key), "left").select(
            F.lit(table).alias("table_name"), F.col(code).cast("string").alias("code"), F.col(name).alias("name"),
            F.coalesce(COUNT, F.lit(0)).alias(COUNT),
        )
        for table, dim, code, name, key in members
    ]
    return reduce(DataFrame.unionByName, parts)


def run_refresh_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, "dashboard")
    build_warehouse(spark, read_inputs(spark, source_dir), wh)
    return refresh_dashboard(spark, wh)


def run_sink_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write valid arrivals twice to one fresh folder (overwrite) and read back what it holds."""
    folder = scratch_dir(spark, "sink")
    valid = valid_arrivals(read_raw(spark, source_dir, "arrivals")).select(*ARRIVAL_COLUMNS)
    write_parquet(valid, folder)
    write_parquet(valid, folder)
    return spark.read.parquet(folder).select(*ARRIVAL_COLUMNS)


def run_check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    inputs = read_inputs(spark, source_dir)
    star = build_star(spark, inputs, build_dimensions(spark, inputs, check=False))
    tables = star.tables() | {"fact_arrivals": star.fact_with(["cicid"])}
    return check_primary_keys({name: (df, NATURAL_KEYS[name]) for name, df in tables.items()})


def run_check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    star = build_star(spark, read_inputs(spark, source_dir))
    links = {
        "arrival_date_id": star.dims.time,
        "departure_date_id": star.dims.time,
        "country_of_citizenship_id": star.dims.country,
        "country_of_residence_id": star.dims.country,
        "port_of_entry_id": star.dims.port,
        "destination_state_id": star.dims.state,
        "i94_entry_mode_id": star.dims.entry_mode,
        "visa_category_id": star.dims.visa_category,
    }
    return check_foreign_keys(star.fact_with(list(links)), links)


# Ad hoc question answered over the published views: arrivals per region and entry type.
AD_HOC_SQL = """SELECT c.region, m.entry_type, count(*) AS visitor_count
FROM fact_arrivals f
JOIN dim_country c ON f.country_of_residence_id = c.id
JOIN dim_entry_mode m ON f.i94_entry_mode_id = m.id
GROUP BY c.region, m.entry_type"""


def sql_over_star(spark: SparkSession, star: Star, query: str) -> DataFrame:
    """Register the star's tables as views under their names and run ``query`` over them."""
    register_views(star.tables())
    return spark.sql(query)


def run_sql_over_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the warehouse, then answer ``AD_HOC_SQL`` from its tables."""
    wh = _warehouse(spark, "views")
    build_warehouse(spark, read_inputs(spark, source_dir), wh)
    return sql_over_star(spark, published_star(spark, wh), AD_HOC_SQL)


# ---- reference SQL (DuckDB) over the raw tables ------------------------------------------

_DAYS = """(SELECT TRY_CAST(trunc(arrdate) AS INTEGER) AS d FROM valid
            UNION SELECT TRY_CAST(trunc(depdate) AS INTEGER) FROM valid)"""

PUBLISHED_COUNTS_SQL = with_sql(VALID_ARRIVALS_SQL, COUNTRY_LIST_SQL, PORT_LIST_SQL, STATE_TOTALS_SQL) + f"""
SELECT 'fact_arrivals' AS table_name, (SELECT count(*) FROM valid) AS row_count
UNION ALL SELECT 'dim_country', (SELECT count(*) FROM countries)
UNION ALL SELECT 'dim_port', (SELECT count(*) FROM ports)
UNION ALL SELECT 'dim_state', (SELECT count(*) FROM states)
UNION ALL SELECT 'dim_time', (SELECT count(*) FROM {_DAYS} t)
UNION ALL SELECT 'dim_entry_mode', 4
UNION ALL SELECT 'dim_visa_category', 3"""

REFRESH_PERIOD_SQL = """WITH resent_periods AS (SELECT DISTINCT i94yr, i94mon FROM arrivals_resent),
delivery AS (
  SELECT a.* FROM arrivals a
  UNION ALL SELECT cicid, i94yr, i94mon, i94cit, i94res, i94port, arrdate, i94mode, i94addr, depdate, i94bir,
    i94visa, count, dtadfile, visapost, occup, entdepa, entdepd, entdepu, matflag, biryear, dtaddto, gender,
    insnum, airline, admnum, fltno, visatype FROM arrivals_resent
),
rows AS (
  SELECT * FROM delivery d WHERE (d.i94yr, d.i94mon) IN (SELECT (i94yr, i94mon) FROM resent_periods)
  UNION ALL
  SELECT * FROM arrivals a WHERE (a.i94yr, a.i94mon) NOT IN (SELECT (i94yr, i94mon) FROM resent_periods)
)
SELECT CAST(trunc(i94yr) AS INTEGER) AS i94yr, CAST(trunc(i94mon) AS INTEGER) AS i94mon, count(*) AS arrival_rows
FROM rows
WHERE TRY_CAST(trunc(arrdate) AS INTEGER) >= 0 AND TRY_CAST(trunc(depdate) AS INTEGER) >= 0 AND gender IS NOT NULL
GROUP BY 1, 2"""

MERGE_ARRIVAL_UPDATES_SQL = """WITH versions AS (
  SELECT cicid, i94yr, i94mon, arrdate, depdate, dtadfile, matflag, gender, false AS from_resent FROM arrivals
  UNION ALL
  SELECT cicid, i94yr, i94mon, arrdate, depdate, dtadfile, matflag, gender, true FROM arrivals_resent
),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY TRY_CAST(trunc(cicid) AS BIGINT)
      ORDER BY dtadfile DESC NULLS LAST, from_resent DESC,
               CASE WHEN NOT isnan(depdate) THEN depdate END DESC NULLS LAST,
               CASE WHEN NOT isnan(arrdate) THEN arrdate END DESC NULLS LAST, gender DESC NULLS LAST, matflag DESC NULLS LAST,
               i94yr DESC NULLS LAST, i94mon DESC NULLS LAST) AS rn
    FROM versions) t WHERE rn = 1
)
SELECT TRY_CAST(trunc(cicid) AS BIGINT) AS cicid, CAST(trunc(i94yr) AS INTEGER) AS i94yr,
  CAST(trunc(i94mon) AS INTEGER) AS i94mon,
  DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS arrival_date,
  DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER) AS departure_date,
  dtadfile, matflag, from_resent
FROM winners
WHERE TRY_CAST(trunc(arrdate) AS INTEGER) >= 0 AND TRY_CAST(trunc(depdate) AS INTEGER) >= 0 AND gender IS NOT NULL"""

SINK_PARQUET_SQL = with_sql(VALID_ARRIVALS_SQL) + "SELECT * FROM valid"

CHECK_PRIMARY_KEY_SQL = with_sql(VALID_ARRIVALS_SQL, COUNTRY_LIST_SQL, PORT_LIST_SQL, STATE_TOTALS_SQL) + f""",
keyed AS (
  SELECT 'dim_country' AS table_name, 'country_code' AS key_column, CAST(country_code AS VARCHAR) AS k FROM countries
  UNION ALL SELECT 'dim_port', 'code', code FROM ports
  UNION ALL SELECT 'dim_state', 'state_province_code', state_code FROM states
  UNION ALL SELECT 'dim_time', 'i94_date', CAST(d AS VARCHAR) FROM {_DAYS} t
  UNION ALL SELECT 'dim_entry_mode', 'entry_type_code', k FROM (VALUES ('1'), ('2'), ('3'), ('9')) v(k)
  UNION ALL SELECT 'dim_visa_category', 'visa_code', k FROM (VALUES ('1'), ('2'), ('3')) v(k)
  UNION ALL SELECT 'fact_arrivals', 'cicid', CAST(TRY_CAST(trunc(cicid) AS BIGINT) AS VARCHAR) FROM valid
)
SELECT table_name, key_column, count(*) AS row_count, count(*) FILTER (WHERE k IS NULL) AS null_keys,
  count(DISTINCT k) AS distinct_keys,
  count(*) FILTER (WHERE k IS NULL) = 0 AND count(DISTINCT k) = count(*) AS passed
FROM keyed GROUP BY table_name, key_column"""

CHECK_FOREIGN_KEYS_SQL = with_sql(VALID_ARRIVALS_SQL, COUNTRY_LIST_SQL, PORT_LIST_SQL, STATE_TOTALS_SQL) + """
SELECT 'arrival_date_id' AS link, CAST(0 AS BIGINT) AS null_keys, CAST(0 AS BIGINT) AS orphan_keys
UNION ALL SELECT 'departure_date_id', 0, 0
UNION ALL SELECT 'country_of_citizenship_id', count(*) FILTER (WHERE TRY_CAST(trunc(i94cit) AS INTEGER) IS NULL
  OR TRY_CAST(trunc(i94cit) AS INTEGER) NOT IN (SELECT country_code FROM countries)), 0 FROM valid
UNION ALL SELECT 'country_of_residence_id', count(*) FILTER (WHERE TRY_CAST(trunc(i94res) AS INTEGER) IS NULL
  OR TRY_CAST(trunc(i94res) AS INTEGER) NOT IN (SELECT country_code FROM countries)), 0 FROM valid
UNION ALL SELECT 'port_of_entry_id', count(*) FILTER (WHERE i94port IS NULL
  OR i94port NOT IN (SELECT code FROM ports)), 0 FROM valid
UNION ALL SELECT 'destination_state_id', count(*) FILTER (WHERE i94addr IS NULL
  OR i94addr NOT IN (SELECT state_code FROM states)), 0 FROM valid
UNION ALL SELECT 'i94_entry_mode_id', count(*) FILTER (WHERE TRY_CAST(trunc(i94mode) AS INTEGER) IS NULL
  OR TRY_CAST(trunc(i94mode) AS INTEGER) NOT IN (1, 2, 3, 9)), 0 FROM valid
UNION ALL SELECT 'visa_category_id', count(*) FILTER (WHERE TRY_CAST(trunc(i94visa) AS INTEGER) IS NULL
  OR TRY_CAST(trunc(i94visa) AS INTEGER) NOT IN (1, 2, 3)), 0 FROM valid"""

AD_HOC_REFERENCE_SQL = with_sql(VALID_ARRIVALS_SQL, COUNTRY_LIST_SQL, RESIDENT_ARRIVALS_SQL) + """
SELECT region, m.entry_type, count(*) AS visitor_count
FROM resident r JOIN (VALUES (1, 'Air'), (2, 'Sea'), (3, 'Land'), (9, 'Not Reported')) m(code, entry_type)
  ON TRY_CAST(trunc(r.i94mode) AS INTEGER) = m.code
GROUP BY 1, 2"""

REFRESH_DASHBOARD_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS report, {REPORT_LABELS[name]} AS label, {quarter} AS quarter, "
    f"CAST(sum(visitor_count) AS BIGINT) AS visitor_count FROM ({sql}) t GROUP BY 1, 2, 3"
    for name, quarter, sql in [
        ("visitors_by_country", "NULL", VISITORS_BY_COUNTRY_SQL),
        ("visitors_by_region", "NULL", VISITORS_BY_REGION_SQL),
        ("visitors_by_state", "NULL", VISITORS_BY_STATE_SQL),
        ("visitors_by_region_quarter", "quarter", VISITORS_BY_REGION_QUARTER_SQL),
        ("visitors_by_port", "quarter", VISITORS_BY_PORT_SQL),
    ]
)
