"""Cleaning raw arrivals and building the arrivals fact.

``clean_arrivals`` validates, casts and conforms codes to sentinels; ``fact_arrivals``
resolves the seven dimension keys and projects the published fact. Lookups are broadcast
joins against dimension-sized tables (size checked), so the fact is never shuffled: it
streams from the Parquet scan through the joins to the writer in one stage.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import (
    date_key,
    epoch_days_to_date,
    fill_unknown,
    to_bigint,
    to_int,
    to_whole_decimal,
)
from starforge.operators.keys import period_row_ids
from starforge.operators.lookup import BROADCAST_MAX_ROWS, check_lookups, conform, lookup
from starforge.plans.inputs import (
    ARRIVAL_COLUMNS,
    UNKNOWN_COUNTRY,
    UNKNOWN_PORT,
    country_list,
    port_list,
    valid_arrivals,
)
from starforge.session import scratch_dir

CLEAN_COLUMNS = [
    "id", "cicid", "i94yr", "i94mon", "i94cit_cleaned", "i94res_cleaned", "i94port_cleaned",
    "i94port", "arrdate", "i94mode", "i94addr", "depdate", "i94bir", "i94visa", "count",
    "dtadfile", "visapost", "occup", "entdepa", "entdepd", "entdepu", "matflag", "biryear",
    "dtaddto", "gender", "insnum", "airline", "admnum", "fltno", "visatype",
]

FACT_COLUMNS = [
    "id", "cicid", "visitor_birth_year", "gender", "i94_entry_mode_id", "insnum", "airline",
    "admnum", "fltno", "dtadfile", "i94visa", "visapost_1", "occup_1", "entdepa", "entdepd",
    "matflag", "arrival_date_id", "departure_date_id", "country_of_citizenship_id",
    "country_of_residence_id", "port_of_entry_id", "destination_state_id", "visa_category_id",
    "i94yr", "i94mon",
]


def conform_countries(df: DataFrame, countries: DataFrame, roles=("i94cit", "i94res"), bounded: bool = False) -> DataFrame:
    """Add ``<role>_cleaned``: the int code if listed, else 9999 (also NULL and NaN)."""
    out = df
    for role in roles:
        out = conform(out, to_int(role), countries, "country_code", UNKNOWN_COUNTRY,
                      f"{role}_cleaned", bounded=bounded)
        out = out.withColumn(f"{role}_cleaned", F.col(f"{role}_cleaned").cast("int"))
    return out


def conform_port(df: DataFrame, ports: DataFrame, bounded: bool = False) -> DataFrame:
    """Add i94port_cleaned: i94port if exactly a listed code (case and spaces matter), else 'xxx'."""
    return conform(df, F.col("i94port"), ports, "code", UNKNOWN_PORT, "i94port_cleaned", bounded=bounded)


def clean_arrivals(
    arrivals: DataFrame,
    country_codes: DataFrame,
    port_codes: DataFrame,
    columns: list[str] | None = None,
    bounded: bool = False,
    countries: DataFrame | None = None,
    ports: DataFrame | None = None,
) -> DataFrame:
    """Valid arrivals with cast codes, conformed countries and port, and a record key ``id``.

    Repeated rows are kept (each is an admission record). ``id`` is unique and positive.
    ``columns`` (default all of ``CLEAN_COLUMNS``) limits the work to what a caller needs:
    conforming joins whose output is not asked for are left out of the plan. ``countries``
    and ``ports`` (with ``country_code`` / ``code`` columns, e.g. the dimensions) replace the
    lists derived from the raw lookups.
    """
    wanted = columns or CLEAN_COLUMNS
    valid = valid_arrivals(arrivals.select(*ARRIVAL_COLUMNS))
    if "id" in wanted:
        valid = valid.withColumn("id", period_row_ids("i94yr", "i94mon"))
    roles = [r for r in ("i94cit", "i94res") if f"{r}_cleaned" in wanted]
    if roles:
        known = countries if countries is not None else country_list(country_codes)
        valid = conform_countries(valid, known, roles, bounded=bounded)
    if "i94port_cleaned" in wanted:
        known = ports if ports is not None else port_list(port_codes)
        valid = conform_port(valid, known, bounded=bounded)
    return valid.select(
        *[
            to_bigint("cicid").alias("cicid") if c == "cicid"
            else to_int("i94bir").alias("i94bir") if c == "i94bir"
            else F.col(c)
            for c in wanted
        ]
    )


# Code column of each lookup dimension.
DIMENSION_CODES = {
    "country": "country_code",
    "port": "code",
    "state": "state_province_code",
    "entry_mode": "entry_type_code",
    "visa_category": "visa_code",
}


@dataclass(frozen=True)
class Dimensions:
    """The six dimensions a fact resolves its keys against.

    ``checked`` is True once codes are known to be unique and small dimensions carry a
    broadcast hint (see ``check``), so lookups need no further jobs.
    """

    country: DataFrame
    port: DataFrame
    state: DataFrame
    time: DataFrame
    entry_mode: DataFrame
    visa_category: DataFrame
    checked: bool = False

    def check(self) -> "Dimensions":
        """One job: no lookup dimension's code repeats. Those of a bounded size are hinted to be
        broadcast; larger ones are joined by shuffle."""
        rows = check_lookups({f"dim_{name}": (getattr(self, name), code) for name, code in DIMENSION_CODES.items()})
        small = {n: F.broadcast(getattr(self, n)) for n in DIMENSION_CODES if rows[f"dim_{n}"] <= BROADCAST_MAX_ROWS}
        return replace(self, checked=True, **small)


def stored_dimension(frame: DataFrame, name: str) -> DataFrame:
    """A dimension built from a lookup file, stored in a fresh folder, read back and checked.

    Later plans then read the stored rows instead of building the dimension for each lookup, and
    a lookup file replaced later shows in the next build.
    """
    spark = frame.sparkSession
    path = scratch_dir(spark, f"dimension-{name}")
    frame.write.parquet(path)
    stored = spark.read.schema(frame.schema).parquet(path)
    rows = check_lookups({f"dim_{name}": (stored, DIMENSION_CODES[name])})
    return F.broadcast(stored) if rows[f"dim_{name}"] <= BROADCAST_MAX_ROWS else stored


def known_countries(countries: DataFrame) -> DataFrame:
    """Countries that codes can match: a row for the unknown-country sentinel matches nothing."""
    return countries.where(F.col("country_code") != UNKNOWN_COUNTRY)


def known_ports(ports: DataFrame) -> DataFrame:
    """Ports that codes can match: a row for the unknown-port sentinel matches nothing."""
    return ports.where(F.col("code") != UNKNOWN_PORT)


def _key_lookup(dims: Dimensions, fk: str):
    """Of a fact key: its code in cleaned arrivals, its dimension and the dimension's code column.

    Only that dimension is asked for, so that others need not be built.
    """
    code, name = {
        "country_of_citizenship_id": (F.col("i94cit_cleaned"), "country"),
        "country_of_residence_id": (F.col("i94res_cleaned"), "country"),
        "port_of_entry_id": (F.col("i94port_cleaned"), "port"),
        "destination_state_id": (F.col("i94addr"), "state"),
        "i94_entry_mode_id": (to_int("i94mode"), "entry_mode"),
        "visa_category_id": (to_int("i94visa"), "visa_category"),
    }[fk]
    known = {"country": known_countries, "port": known_ports}.get(name, lambda dim: dim)
    return code, known(getattr(dims, name)), DIMENSION_CODES[name]


def resolve_keys(clean: DataFrame, dims: Dimensions, keys: list[str] | None = None) -> DataFrame:
    """Add dimension keys to cleaned arrivals; unmatched codes give NULL keys.

    Date keys are computed (``yyyymmdd`` of 1960-01-01 plus the offset), which equals the
    time dimension's id for every day it holds, so the fact needs no join for them. The
    rest are broadcast lookups on codes that must be unique in their dimension.
    """
    keys = keys if keys is not None else FACT_KEYS
    out = clean
    if "arrival_date_id" in keys:
        out = out.withColumn("arrival_date_id", date_key(epoch_days_to_date("arrdate")))
    if "departure_date_id" in keys:
        out = out.withColumn("departure_date_id", date_key(epoch_days_to_date("depdate")))
    for fk in FACT_KEYS[2:]:
        if fk in keys:
            code, dim, dim_code = _key_lookup(dims, fk)
            out = lookup(out, code, dim, dim_code, {"id": fk}, bounded=dims.checked,
                         check_unique=not dims.checked)
    return out


FACT_KEYS = [
    "arrival_date_id", "departure_date_id", "country_of_citizenship_id",
    "country_of_residence_id", "port_of_entry_id", "destination_state_id",
    "i94_entry_mode_id", "visa_category_id",
]

# Fact columns computed from cleaned arrivals without a lookup.
_FACT_EXPRESSIONS = {
    "visitor_birth_year": lambda: to_whole_decimal("biryear"),
    "admnum": lambda: to_whole_decimal("admnum"),
    "visapost_1": lambda: fill_unknown("visapost"),
    "occup_1": lambda: fill_unknown("occup"),
    "i94yr": lambda: to_int("i94yr"),
    "i94mon": lambda: to_int("i94mon"),
}

# Cleaned columns each fact column needs.
_NEEDS = {
    "country_of_citizenship_id": ["i94cit_cleaned"],
    "country_of_residence_id": ["i94res_cleaned"],
    "port_of_entry_id": ["i94port_cleaned"],
    "destination_state_id": ["i94addr"],
    "i94_entry_mode_id": ["i94mode"],
    "visa_category_id": ["i94visa"],
    "arrival_date_id": ["arrdate"],
    "departure_date_id": ["depdate"],
    "visitor_birth_year": ["biryear"],
    "visapost_1": ["visapost"],
    "occup_1": ["occup"],
}


def fact_from_clean(clean: DataFrame, dims: Dimensions, columns: list[str] | None = None) -> DataFrame:
    """Project the published fact (or the listed ``columns`` of it) from cleaned arrivals."""
    columns = columns or FACT_COLUMNS
    keyed = resolve_keys(clean, dims, [c for c in columns if c in FACT_KEYS])
    return keyed.select(
        *[_FACT_EXPRESSIONS[c]().alias(c) if c in _FACT_EXPRESSIONS else F.col(c) for c in columns]
    )


# Keys that cleaned arrivals resolve through a conformed code: fact key -> raw code.
_CONFORMED_KEYS = {
    "country_of_citizenship_id": "i94cit",
    "country_of_residence_id": "i94res",
    "port_of_entry_id": "i94port",
}


def conformed_key(df: DataFrame, dims: Dimensions, fk: str) -> DataFrame:
    """Add ``fk`` in one broadcast join: the id of the row whose code equals the raw code, or
    NULL where none does. Equal to conforming the code first and then looking it up, with one
    join instead of two. Requires checked dimensions (unique codes)."""
    raw = _CONFORMED_KEYS[fk]
    _, dim, dim_code = _key_lookup(dims, fk)
    code = to_int(raw) if dim_code == "country_code" else F.col(raw)
    side = dim.select(F.col(dim_code).alias("_code"), F.col("id").alias(fk))
    return df.join(side, code == F.col("_code"), "left").drop("_code")


def fact_arrivals(
    arrivals: DataFrame,
    country_codes: DataFrame,
    port_codes: DataFrame,
    dims: Dimensions,
    columns: list[str] | None = None,
) -> DataFrame:
    """Fact rows for valid arrivals (repeats kept) with keys to all six dimensions.

    ``columns`` limits the result (and the lookups performed) to part of the fact. With
    checked dimensions each key costs one broadcast join on the raw code; otherwise codes
    are conformed against the raw lookups first and then looked up.
    """
    columns = columns or FACT_COLUMNS
    if not dims.checked:
        needed = []
        for c in columns:
            for n in _NEEDS.get(c, [c]):
                if n not in needed:
                    needed.append(n)
        clean = clean_arrivals(arrivals, country_codes, port_codes, needed)
        return fact_from_clean(clean, dims, columns)
    valid = valid_arrivals(arrivals.select(*ARRIVAL_COLUMNS))
    if "id" in columns:
        valid = valid.withColumn("id", period_row_ids("i94yr", "i94mon"))
    for fk in _CONFORMED_KEYS:
        if fk in columns:
            valid = conformed_key(valid, dims, fk)
    keyed = resolve_keys(valid, dims, [c for c in columns if c in FACT_KEYS and c not in _CONFORMED_KEYS])
    return keyed.select(
        *[
            _FACT_EXPRESSIONS[c]().alias(c) if c in _FACT_EXPRESSIONS
            else to_bigint("cicid").alias("cicid") if c == "cicid"
            else F.col(c)
            for c in columns
        ]
    )
