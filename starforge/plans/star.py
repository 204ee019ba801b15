"""The arrivals star: one fact and six dimensions, built lazily from raw inputs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans.dimensions import (
    dim_country,
    dim_entry_mode,
    dim_port,
    dim_state,
    dim_time,
    dim_visa_category,
)
from starforge.plans.fact import FACT_COLUMNS, Dimensions, fact_arrivals, stored_dimension
from starforge.plans.inputs import Inputs, read_inputs, valid_arrivals

# Published table names, fact first.
TABLES = [
    "fact_arrivals",
    "dim_country",
    "dim_port",
    "dim_state",
    "dim_time",
    "dim_entry_mode",
    "dim_visa_category",
]

# Natural key of each published table.
NATURAL_KEYS = {
    "dim_country": "country_code",
    "dim_port": "code",
    "dim_state": "state_province_code",
    "dim_time": "i94_date",
    "dim_entry_mode": "entry_type_code",
    "dim_visa_category": "visa_code",
    "fact_arrivals": "cicid",
}


@dataclass(frozen=True)
class Star:
    """A fact with its dimensions. Tables may be lazy plans or stored tables read back."""

    stored_fact: DataFrame | None
    dims: Dimensions | DimensionsOnDemand
    partial_fact: Callable[[list[str]], DataFrame] | None = None

    @property
    def fact(self) -> DataFrame:
        """The whole fact (built on first use when the star comes from raw inputs)."""
        if self.stored_fact is not None:
            return self.stored_fact
        return self.partial_fact(FACT_COLUMNS)

    def fact_with(self, columns: list[str]) -> DataFrame:
        """Only ``columns`` of the fact. A star built from raw inputs performs only the
        lookups those columns need; a stored star just prunes columns at the scan."""
        if self.partial_fact is not None:
            return self.partial_fact(columns)
        return self.fact.select(*columns)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "fact_arrivals": self.fact,
            "dim_country": self.dims.country,
            "dim_port": self.dims.port,
            "dim_state": self.dims.state,
            "dim_time": self.dims.time,
            "dim_entry_mode": self.dims.entry_mode,
            "dim_visa_category": self.dims.visa_category,
        }


class DimensionsOnDemand:
    """The dimensions of a delivery as ``Dimensions`` has them, each built, stored and checked when
    first asked for: a job neither reads nor fails on lookups that it does not use."""

    checked = True

    def __init__(self, spark: SparkSession, inputs: Inputs):
        self.spark, self.inputs = spark, inputs

    @cached_property
    def country(self) -> DataFrame:
        return stored_dimension(dim_country(self.inputs.country_codes), "country")

    @cached_property
    def port(self) -> DataFrame:
        return stored_dimension(dim_port(self.inputs.port_codes), "port")

    @cached_property
    def state(self) -> DataFrame:
        return stored_dimension(dim_state(self.inputs.city_demographics), "state")

    @cached_property
    def time(self) -> DataFrame:
        return dim_time(valid_arrivals(self.inputs.arrivals))

    @cached_property
    def entry_mode(self) -> DataFrame:
        return F.broadcast(dim_entry_mode(self.spark))

    @cached_property
    def visa_category(self) -> DataFrame:
        return F.broadcast(dim_visa_category(self.spark))


def build_dimensions(spark: SparkSession, inputs: Inputs, check: bool = True) -> Dimensions | DimensionsOnDemand:
    """The six dimensions of a delivery, each stored and checked when first used.

    Without ``check`` they are plain plans, for callers that write them and read them back checked.
    """
    if check:
        return DimensionsOnDemand(spark, inputs)
    return Dimensions(
        country=dim_country(inputs.country_codes),
        port=dim_port(inputs.port_codes),
        state=dim_state(inputs.city_demographics),
        time=dim_time(valid_arrivals(inputs.arrivals)),
        entry_mode=dim_entry_mode(spark),
        visa_category=dim_visa_category(spark),
    )


def build_star(spark: SparkSession, inputs: Inputs, dims: Dimensions | None = None) -> Star:
    """The star of a delivery (lazy). ``dims`` may be stored dimensions to resolve against."""
    dims = dims or build_dimensions(spark, inputs)

    def partial(columns: list[str]) -> DataFrame:
        return fact_arrivals(inputs.arrivals, inputs.country_codes, inputs.port_codes, dims, columns)

    return Star(stored_fact=None, dims=dims, partial_fact=partial)


def star_from(spark: SparkSession, source_dir: str) -> Star:
    """The star built from the raw tables in ``source_dir``."""
    return build_star(spark, read_inputs(spark, source_dir))


def _read(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_dimensions(
    spark: SparkSession, locations: dict[str, str], schemas: dict | None = None
) -> Dimensions:
    """Stored dimensions read back from ``{dim_* name: Parquet folder}`` and checked
    (unique codes) in one job."""
    schemas = schemas or {}
    t = {name: _read(spark, locations[name], schemas.get(name)) for name in TABLES if name != "fact_arrivals"}
    return Dimensions(
        country=t["dim_country"], port=t["dim_port"], state=t["dim_state"], time=t["dim_time"],
        entry_mode=t["dim_entry_mode"], visa_category=t["dim_visa_category"],
    ).check()


def read_star(spark: SparkSession, locations: dict[str, str], schemas: dict | None = None) -> Star:
    """A stored star, read back from ``{table name: Parquet folder}`` (with the tables'
    schemas when known, which also covers folders written empty)."""
    schemas = schemas or {}
    t = {name: _read(spark, path, schemas.get(name)) for name, path in locations.items()}
    return Star(
        stored_fact=t["fact_arrivals"],
        dims=Dimensions(
            country=t["dim_country"],
            port=t["dim_port"],
            state=t["dim_state"],
            time=t["dim_time"],
            entry_mode=t["dim_entry_mode"],
            visa_category=t["dim_visa_category"],
        ),
    )
