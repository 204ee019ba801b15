"""Analyses of valid arrivals beyond the warehouse reports.

Every analysis aggregates before it joins or ranks: counts are combined map-side, so a key
holding a large share of the rows (one busy port, one country) is reduced per task before
any shuffle, and ranking windows only ever see aggregated rows.

Each ``run_*`` function reads the raw tables of a folder and returns one result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions import (
    epoch_days_to_date,
    percentage,
    to_bigint,
    to_int,
    to_whole_decimal,
    whole_days,
)
from starforge.functions.ratios import share
from starforge.operators.aggregate import COUNT, count_by, rollup_counts, share_of_group, top_k_per_group, top_n
from starforge.operators.cleaning import filter_valid
from starforge.operators.graph import connected_components
from starforge.operators.lookup import checked_broadcast, lookup
from starforge.plans.star import build_dimensions
from starforge.plans.inputs import (
    COUNTRY_LIST_SQL,
    ENTRY_MODES,
    PORT_LIST_SQL,
    RESIDENT_ARRIVALS_SQL,
    STATE_TOTALS_SQL,
    VALID_ARRIVALS_SQL,
    admitted_rules,
    port_list,
    read_inputs,
    read_raw,
    valid_arrivals,
    with_sql,
)


def resident_arrivals(arrivals: DataFrame, countries: DataFrame, checked: bool = False) -> DataFrame:
    """Rows resolved to their country of residence (inner), with country_name and region.

    ``checked`` states that ``countries`` is a checked dimension (bounded, unique codes), so
    it is broadcast as is; otherwise its size is counted and its codes guarded in-plan.
    """
    return lookup(
        arrivals, to_int("i94res"), countries, "country_code",
        {"country_name": "country_name", "region": "region"}, how="inner",
        bounded=checked, check_unique=not checked,
    )


def _arrival_date() -> Column:
    return epoch_days_to_date("arrdate")


def _stay_days() -> Column:
    return whole_days("depdate") - whole_days("arrdate")


def _known(df: DataFrame, col: str, flag: str, checked: bool) -> DataFrame:
    codes = df.select(F.col(col).alias(flag)).where(F.col(flag).isNotNull()).distinct()
    return codes if checked else checked_broadcast(codes)


def unmatched_codes(
    valid: DataFrame, countries: DataFrame, ports: DataFrame, states: DataFrame, checked: bool = False
) -> DataFrame:
    """(code_kind, raw_value, rows) for codes of valid arrivals that match no lookup row.

    All five kinds are flagged in one pass (broadcast joins against the distinct known
    codes), exploded to (kind, value) pairs and counted.
    """
    def known(df: DataFrame, col: str, flag: str) -> DataFrame:
        return _known(df, col, flag, checked)

    rows = valid.select(
        to_int("i94cit").alias("cit"), to_int("i94res").alias("res"),
        F.col("i94port").alias("port"), F.col("i94addr").alias("addr"), to_int("i94mode").alias("mode"),
    )
    rows = rows.join(known(countries, "country_code", "_cit"), F.col("cit") == F.col("_cit"), "left")
    rows = rows.join(known(countries, "country_code", "_res"), F.col("res") == F.col("_res"), "left")
    rows = rows.join(known(ports, "code", "_port"), F.col("port") == F.col("_port"), "left")
    rows = rows.join(known(states, "state_code", "_addr"), F.col("addr") == F.col("_addr"), "left")
    modes = [code for code, _ in ENTRY_MODES]
    misses = F.array(
        F.when(F.col("_cit").isNull(), F.struct(F.lit("citizenship").alias("k"), F.col("cit").cast("string").alias("v"))),
        F.when(F.col("_res").isNull(), F.struct(F.lit("residence").alias("k"), F.col("res").cast("string").alias("v"))),
        F.when(F.col("_port").isNull(), F.struct(F.lit("port").alias("k"), F.col("port").alias("v"))),
        F.when(F.col("_addr").isNull(), F.struct(F.lit("state").alias("k"), F.col("addr").alias("v"))),
        F.when(~F.coalesce(F.col("mode").isin(modes), F.lit(False)),
               F.struct(F.lit("mode").alias("k"), F.col("mode").cast("string").alias("v"))),
    )
    pairs = rows.select(F.explode(misses).alias("m")).where(F.col("m").isNotNull())
    return count_by(pairs.select(F.col("m.k").alias("code_kind"), F.col("m.v").alias("raw_value")),
                    ["code_kind", "raw_value"], "rows")


def stay_length_by_visa(valid: DataFrame) -> DataFrame:
    """Per visa category: arrivals with stay >= 0 and mean, min and max stay in days."""
    stays = valid.select(to_int("i94visa").alias("i94visa"), _stay_days().alias("stay")).where(F.col("stay") >= 0)
    return stays.groupBy("i94visa").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.avg("stay").alias("avg_stay_days"),
        F.min("stay").alias("min_stay_days"),
        F.max("stay").alias("max_stay_days"),
    )


def missing_departures_by_country(arrivals: DataFrame, countries: DataFrame, checked: bool = False) -> DataFrame:
    """Per country of residence: admitted rows, those without departure, and their share."""
    admitted = filter_valid(arrivals, admitted_rules())
    resident = resident_arrivals(admitted.select("i94res", "depdate"), countries, checked)
    missing = F.col("depdate").isNull() | F.isnan("depdate")
    out = resident.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("admitted"), F.count_if(missing).alias("no_departure")
    )
    return out.withColumn("no_departure_share", share("no_departure", "admitted"))


def visitors_by_mode_month(valid: DataFrame, entry_modes: DataFrame) -> DataFrame:
    """(entry_type, month of arrival, visitor_count); unknown modes are not counted."""
    counts = count_by(
        valid.select(to_int("i94mode").alias("mode"), F.month(_arrival_date()).alias("month")),
        ["mode", "month"],
    )
    labelled = counts.join(
        F.broadcast(entry_modes.select(F.col("entry_type_code").alias("mode"), "entry_type")), "mode"
    )
    return labelled.groupBy("entry_type", "month").agg(F.sum(COUNT).cast("bigint").alias(COUNT))


def age_bands_by_country(resident: DataFrame) -> DataFrame:
    """(country_name, ten-year age band, visitor_count); unknown age is a NULL band."""
    band = (F.floor(to_int("i94bir") / F.lit(10)) * 10).cast("int")
    return count_by(resident.select("country_name", band.alias("age_band")), ["country_name", "age_band"])


def gender_mix_by_region(resident: DataFrame) -> DataFrame:
    """(region, gender, visitor_count, share of the region's counted arrivals)."""
    counts = count_by(resident.select("region", "gender"), ["region", "gender"])
    return share_of_group(counts, ["region"])


def top_airlines_by_port(valid: DataFrame, ports: DataFrame, k: int = 3, checked: bool = False) -> DataFrame:
    """The ``k`` carriers with most arrivals per listed port; ties by carrier name."""
    codes = _known(ports, "code", "i94port", checked)
    counted = count_by(
        valid.where(F.col("airline").isNotNull()).select("i94port", "airline").join(codes, "i94port", "left_semi"),
        ["i94port", "airline"],
    )
    ranked = top_k_per_group(counted, ["i94port"], k, [F.col(COUNT).desc(), F.col("airline").asc()])
    return ranked.select(F.col("i94port").alias("code"), "rank", "airline", COUNT)


def busiest_days_by_port(valid: DataFrame, ports: DataFrame, k: int = 3, checked: bool = False) -> DataFrame:
    """The ``k`` busiest arrival days per listed port; ties by the earlier date."""
    codes = _known(ports, "code", "i94port", checked)
    counted = count_by(
        valid.select("i94port", _arrival_date().alias("arrival_date")).join(codes, "i94port", "left_semi"),
        ["i94port", "arrival_date"],
    )
    ranked = top_k_per_group(counted, ["i94port"], k, [F.col(COUNT).desc(), F.col("arrival_date").asc()])
    return ranked.select(F.col("i94port").alias("code"), "rank", "arrival_date", COUNT)


def repeat_visitors(valid: DataFrame) -> DataFrame:
    """Admission numbers on two or more distinct records, with first and last arrival."""
    rows = valid.select(
        to_whole_decimal("admnum").alias("admnum"), to_bigint("cicid").alias("cicid"),
        _arrival_date().alias("arrival_date"),
    ).where(F.col("admnum").isNotNull())
    per = rows.groupBy("admnum").agg(
        F.count_distinct("cicid").alias("visits"),
        F.min("arrival_date").alias("first_arrival"),
        F.max("arrival_date").alias("last_arrival"),
    )
    return per.where(F.col("visits") >= 2)


def monthly_growth_by_country(resident: DataFrame) -> DataFrame:
    """Per country and calendar month: count, the preceding month's count and the change."""
    dated = resident.select("country_name", _arrival_date().alias("d"))
    counts = count_by(
        dated.select("country_name", F.year("d").alias("year"), F.month("d").alias("month")),
        ["country_name", "year", "month"],
    ).withColumn("_m", F.col("year") * 12 + F.col("month") - 1)
    previous = counts.select(
        "country_name", (F.col("_m") + 1).alias("_m"), F.col(COUNT).alias("previous_count")
    )
    joined = counts.join(previous, ["country_name", "_m"], "left").withColumn(
        "previous_count", F.coalesce("previous_count", F.lit(0)).cast("bigint")
    )
    change = F.when(
        F.col("previous_count") != 0,
        percentage(F.col(COUNT) - F.col("previous_count"), "previous_count"),
    )
    return joined.select("country_name", "year", "month", COUNT, "previous_count", change.alias("change_pct"))


def daily_running_total(valid: DataFrame) -> DataFrame:
    """Arrivals per arrival date and the running total within the date's year."""
    counts = count_by(valid.select(_arrival_date().alias("arrival_date")), ["arrival_date"])
    w = Window.partitionBy(F.year("arrival_date")).orderBy("arrival_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return counts.withColumn("running_total", F.sum(COUNT).over(w).cast("bigint"))


def visitors_rollup_region_country(resident: DataFrame) -> DataFrame:
    """Counts per (region, country), per region (subtotal) and overall, labelled by level."""
    out = rollup_counts(resident.select("region", "country_name"), ["region", "country_name"],
                        ["country", "region", "all"])
    return out.select("level", "region", "country_name", COUNT)


def approx_distinct_visitors(resident: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct admission numbers per country (HyperLogLog++, ~``rsd`` error)."""
    adm = F.when(~F.isnan("admnum"), F.col("admnum"))
    return resident.groupBy("country_name").agg(
        F.approx_count_distinct(adm, rsd).cast("double").alias("distinct_estimate")
    )


def approx_stay_quantiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile stay per visa category (mergeable sketches)."""
    stays = valid.select(to_int("i94visa").alias("i94visa"), _stay_days().alias("stay")).where(F.col("stay") >= 0)
    q = F.percentile_approx("stay", [0.5, 0.9], accuracy)
    per = stays.groupBy("i94visa").agg(F.count(F.lit(1)).alias("stays"), q.alias("_q"))
    return per.select(
        "i94visa", "stays",
        F.col("_q")[0].cast("double").alias("median_stay"),
        F.col("_q")[1].cast("double").alias("p90_stay"),
    )


def link_visitor_records(valid: DataFrame) -> DataFrame:
    """Group record numbers sharing admission numbers, transitively.

    The graph is bipartite (record - admission number), so a number shared by very many
    records adds one edge per record, never all pairs between them.
    """
    edges = valid.select(
        to_bigint("cicid").alias("node"),
        F.when(~F.isnan("admnum"), F.col("admnum")).alias("link"),
    ).where(F.col("node").isNotNull())
    comps = connected_components(edges)
    return comps.select(
        F.col("node").alias("cicid"),
        F.col("component").alias("component_id"),
        F.col("size").alias("component_size"),
    )


def overstays_by_country(resident: DataFrame) -> DataFrame:
    """Per country of residence: departures after the admitted-until date.

    ``dtaddto`` holds the admitted-until date as ``MMDDYYYY`` (or ``D/S``, admitted for the
    duration of status, which has no end date). Counted are valid arrivals whose
    admitted-until date parses: ``with_limit``; ``overstays`` left after it;
    ``overstay_share`` = overstays / with_limit.
    """
    until = F.to_date(F.try_to_timestamp(F.col("dtaddto"), F.lit("MMddyyyy")))
    dated = resident.select(
        "country_name", until.alias("until"), epoch_days_to_date("depdate").alias("departure")
    ).where(F.col("until").isNotNull())
    out = dated.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("with_limit"),
        F.count_if(F.col("departure") > F.col("until")).alias("overstays"),
    )
    return out.withColumn("overstay_share", share("overstays", "with_limit"))


def visitors_by_visa_type_quarter(valid: DataFrame) -> DataFrame:
    """(visatype as given, quarter of the arrival date, visitor_count); NULL is a class."""
    return count_by(
        valid.select("visatype", F.quarter(_arrival_date()).alias("quarter")), ["visatype", "quarter"]
    )


def port_ranking(valid: DataFrame, ports: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` listed ports with most valid arrivals: rank, code, location, visitor_count.

    Arrivals are counted per raw code first; the join then pairs a few hundred counts with
    the port list, and the planner picks the join from their measured sizes.
    """
    counts = count_by(valid.select("i94port"), ["i94port"])
    listed = ports.groupBy("code").agg(F.min("location").alias("location"))
    joined = counts.join(listed, F.col("i94port") == F.col("code"), "inner")
    ranked = top_n(joined.select("code", "location", COUNT), n, ties=["code"])
    return ranked.select("rank", "code", "location", COUNT)


# ---- jobs over the raw tables of a folder -------------------------------------------------


def _valid(spark: SparkSession, source_dir: str) -> DataFrame:
    return valid_arrivals(read_raw(spark, source_dir, "arrivals"))


def _checked(spark: SparkSession, source_dir: str):
    ins = read_inputs(spark, source_dir)
    return ins, build_dimensions(spark, ins)


def _resident(spark: SparkSession, source_dir: str) -> DataFrame:
    ins, dims = _checked(spark, source_dir)
    return resident_arrivals(valid_arrivals(ins.arrivals), dims.country, checked=True)


def run_unmatched_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    ins, dims = _checked(spark, source_dir)
    states = dims.state.select(F.col("state_province_code").alias("state_code"))
    return unmatched_codes(valid_arrivals(ins.arrivals), dims.country, dims.port, states, checked=True)


def run_stay_length_by_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    return stay_length_by_visa(_valid(spark, source_dir))


def run_missing_departures_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    ins, dims = _checked(spark, source_dir)
    return missing_departures_by_country(ins.arrivals, dims.country, checked=True)


def run_visitors_by_mode_month(spark: SparkSession, source_dir: str) -> DataFrame:
    from starforge.plans.dimensions import dim_entry_mode

    return visitors_by_mode_month(_valid(spark, source_dir), dim_entry_mode(spark))


def run_age_bands_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return age_bands_by_country(_resident(spark, source_dir))


def run_gender_mix_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return gender_mix_by_region(_resident(spark, source_dir))


def run_top_airlines_by_port(spark: SparkSession, source_dir: str) -> DataFrame:
    ins, dims = _checked(spark, source_dir)
    return top_airlines_by_port(valid_arrivals(ins.arrivals), dims.port, checked=True)


def run_busiest_days_by_port(spark: SparkSession, source_dir: str) -> DataFrame:
    ins, dims = _checked(spark, source_dir)
    return busiest_days_by_port(valid_arrivals(ins.arrivals), dims.port, checked=True)


def run_repeat_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat_visitors(_valid(spark, source_dir))


def run_monthly_growth_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_growth_by_country(_resident(spark, source_dir))


def run_daily_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_running_total(_valid(spark, source_dir))


def run_visitors_rollup_region_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return visitors_rollup_region_country(_resident(spark, source_dir))


def run_approx_distinct_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_visitors(_resident(spark, source_dir))


def run_approx_stay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_stay_quantiles(_valid(spark, source_dir))


def run_link_visitor_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return link_visitor_records(_valid(spark, source_dir))


def run_visitors_by_visa_type_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    return visitors_by_visa_type_quarter(_valid(spark, source_dir))


def run_overstays_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return overstays_by_country(_resident(spark, source_dir))


def run_top_n(spark: SparkSession, source_dir: str) -> DataFrame:
    ins = read_inputs(spark, source_dir)
    return port_ranking(valid_arrivals(ins.arrivals), port_list(ins.port_codes))


# ---- reference SQL (DuckDB) ---------------------------------------------------------------

_RESIDENT = with_sql(VALID_ARRIVALS_SQL, COUNTRY_LIST_SQL, RESIDENT_ARRIVALS_SQL)
_STAY = "(TRY_CAST(trunc(depdate) AS INTEGER) - TRY_CAST(trunc(arrdate) AS INTEGER))"

UNMATCHED_CODES_SQL = with_sql(VALID_ARRIVALS_SQL, COUNTRY_LIST_SQL, PORT_LIST_SQL, STATE_TOTALS_SQL) + """,
pairs AS (
  SELECT 'citizenship' AS code_kind, CAST(TRY_CAST(trunc(i94cit) AS INTEGER) AS VARCHAR) AS raw_value FROM valid
  WHERE TRY_CAST(trunc(i94cit) AS INTEGER) IS NULL
     OR TRY_CAST(trunc(i94cit) AS INTEGER) NOT IN (SELECT country_code FROM countries)
  UNION ALL
  SELECT 'residence', CAST(TRY_CAST(trunc(i94res) AS INTEGER) AS VARCHAR) FROM valid
  WHERE TRY_CAST(trunc(i94res) AS INTEGER) IS NULL
     OR TRY_CAST(trunc(i94res) AS INTEGER) NOT IN (SELECT country_code FROM countries)
  UNION ALL
  SELECT 'port', i94port FROM valid
  WHERE i94port IS NULL OR i94port NOT IN (SELECT code FROM ports)
  UNION ALL
  SELECT 'state', i94addr FROM valid
  WHERE i94addr IS NULL OR i94addr NOT IN (SELECT state_code FROM cities)
  UNION ALL
  SELECT 'mode', CAST(TRY_CAST(trunc(i94mode) AS INTEGER) AS VARCHAR) FROM valid
  WHERE TRY_CAST(trunc(i94mode) AS INTEGER) IS NULL OR TRY_CAST(trunc(i94mode) AS INTEGER) NOT IN (1, 2, 3, 9)
)
SELECT code_kind, raw_value, count(*) AS rows FROM pairs GROUP BY 1, 2"""

STAY_LENGTH_BY_VISA_SQL = with_sql(VALID_ARRIVALS_SQL) + f"""SELECT TRY_CAST(trunc(i94visa) AS INTEGER) AS i94visa,
  count(*) AS arrivals, avg({_STAY}) AS avg_stay_days, CAST(min({_STAY}) AS INTEGER) AS min_stay_days,
  CAST(max({_STAY}) AS INTEGER) AS max_stay_days
FROM valid WHERE {_STAY} >= 0 GROUP BY 1"""

MISSING_DEPARTURES_BY_COUNTRY_SQL = with_sql(COUNTRY_LIST_SQL) + """SELECT c.country_name, count(*) AS admitted,
  count(*) FILTER (WHERE a.depdate IS NULL OR isnan(a.depdate)) AS no_departure,
  CAST(count(*) FILTER (WHERE a.depdate IS NULL OR isnan(a.depdate)) AS DOUBLE) / count(*) AS no_departure_share
FROM arrivals a JOIN countries c ON TRY_CAST(trunc(a.i94res) AS INTEGER) = c.country_code
WHERE TRY_CAST(trunc(a.arrdate) AS INTEGER) >= 0 AND a.gender IS NOT NULL
GROUP BY c.country_name"""

VISITORS_BY_MODE_MONTH_SQL = with_sql(VALID_ARRIVALS_SQL) + """SELECT m.entry_type,
  CAST(month(DATE '1960-01-01' + TRY_CAST(trunc(v.arrdate) AS INTEGER)) AS INTEGER) AS month, count(*) AS visitor_count
FROM valid v JOIN (VALUES (1, 'Air'), (2, 'Sea'), (3, 'Land'), (9, 'Not Reported')) m(code, entry_type)
  ON TRY_CAST(trunc(v.i94mode) AS INTEGER) = m.code
GROUP BY 1, 2"""

AGE_BANDS_BY_COUNTRY_SQL = _RESIDENT + """SELECT country_name,
  CAST(floor(TRY_CAST(trunc(i94bir) AS INTEGER) / 10.0) * 10 AS INTEGER) AS age_band, count(*) AS visitor_count
FROM resident GROUP BY 1, 2"""

GENDER_MIX_BY_REGION_SQL = _RESIDENT + """SELECT region, gender, count(*) AS visitor_count,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY region) AS share
FROM resident GROUP BY 1, 2"""

TOP_AIRLINES_BY_PORT_SQL = with_sql(VALID_ARRIVALS_SQL, PORT_LIST_SQL) + """SELECT code, rank, airline, visitor_count FROM (
  SELECT i94port AS code, airline, count(*) AS visitor_count,
         CAST(row_number() OVER (PARTITION BY i94port ORDER BY count(*) DESC, airline) AS INTEGER) AS rank
  FROM valid WHERE airline IS NOT NULL AND i94port IN (SELECT code FROM ports)
  GROUP BY 1, 2) t WHERE rank <= 3"""

BUSIEST_DAYS_BY_PORT_SQL = with_sql(VALID_ARRIVALS_SQL, PORT_LIST_SQL) + """SELECT code, rank, arrival_date, visitor_count FROM (
  SELECT i94port AS code, DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS arrival_date, count(*) AS visitor_count,
         CAST(row_number() OVER (PARTITION BY i94port ORDER BY count(*) DESC,
              DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER)) AS INTEGER) AS rank
  FROM valid WHERE i94port IN (SELECT code FROM ports)
  GROUP BY 1, 2) t WHERE rank <= 3"""

REPEAT_VISITORS_SQL = with_sql(VALID_ARRIVALS_SQL) + """SELECT TRY_CAST(round(admnum) AS DECIMAL(18,0)) AS admnum,
  count(DISTINCT TRY_CAST(trunc(cicid) AS BIGINT)) AS visits,
  min(DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER)) AS first_arrival,
  max(DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER)) AS last_arrival
FROM valid WHERE TRY_CAST(round(admnum) AS DECIMAL(18,0)) IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT TRY_CAST(trunc(cicid) AS BIGINT)) >= 2"""

MONTHLY_GROWTH_BY_COUNTRY_SQL = _RESIDENT + """, counts AS (
  SELECT country_name, CAST(year(arrival_date) AS INTEGER) AS year, CAST(month(arrival_date) AS INTEGER) AS month,
         count(*) AS visitor_count FROM resident GROUP BY 1, 2, 3
)
SELECT c.country_name, c.year, c.month, c.visitor_count, coalesce(p.visitor_count, 0) AS previous_count,
  CASE WHEN coalesce(p.visitor_count, 0) = 0 THEN NULL
       ELSE 100.0 * (c.visitor_count - p.visitor_count) / p.visitor_count END AS change_pct
FROM counts c LEFT JOIN counts p ON c.country_name = p.country_name
  AND c.year * 12 + c.month - 1 = p.year * 12 + p.month"""

DAILY_RUNNING_TOTAL_SQL = with_sql(VALID_ARRIVALS_SQL) + """SELECT arrival_date, visitor_count,
  CAST(sum(visitor_count) OVER (PARTITION BY year(arrival_date) ORDER BY arrival_date) AS BIGINT) AS running_total
FROM (SELECT DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS arrival_date, count(*) AS visitor_count
      FROM valid GROUP BY 1) t"""

VISITORS_ROLLUP_REGION_COUNTRY_SQL = _RESIDENT + """SELECT 'country' AS level, region, country_name, count(*) AS visitor_count
FROM resident GROUP BY region, country_name
UNION ALL SELECT 'region', region, NULL, count(*) FROM resident GROUP BY region
UNION ALL SELECT 'all', NULL, NULL, count(*) FROM resident"""

TOP_N_SQL = with_sql(VALID_ARRIVALS_SQL, PORT_LIST_SQL) + """SELECT CAST(row_number() OVER (ORDER BY visitor_count DESC, code) AS INTEGER) AS rank,
  code, location, visitor_count FROM (
  SELECT p.code, min(p.location) AS location, c.visitor_count
  FROM (SELECT i94port, count(*) AS visitor_count FROM valid GROUP BY 1) c
  JOIN ports p ON c.i94port = p.code GROUP BY p.code, c.visitor_count) t
ORDER BY rank LIMIT 20"""

OVERSTAYS_BY_COUNTRY_SQL = _RESIDENT + """, dated AS (
  SELECT country_name, CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) AS until,
         DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER) AS departure
  FROM resident
)
SELECT country_name, count(*) AS with_limit, count(*) FILTER (WHERE departure > until) AS overstays,
  CAST(count(*) FILTER (WHERE departure > until) AS DOUBLE) / count(*) AS overstay_share
FROM dated WHERE until IS NOT NULL GROUP BY country_name"""

VISITORS_BY_VISA_TYPE_QUARTER_SQL = with_sql(VALID_ARRIVALS_SQL) + """SELECT visatype,
  CAST(quarter(DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER)) AS INTEGER) AS quarter,
  count(*) AS visitor_count
FROM valid GROUP BY 1, 2"""
