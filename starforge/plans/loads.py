"""Tables that grow by staged batches, each loaded exactly once.

The versions of a store are its ledger: they list every batch with its folder and number of rows. A
batch's rows get the ids that follow those of all batches before it, so no id is given twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.operators.keys import stored_row_keys
from starforge.plans.warehouse import Warehouse
from starforge.sources.catalog import align_staged
from starforge.sources.sinks import write_parquet
from starforge.sources.versions import Locations, latest_version, publish_version, version_locations, version_parts


def loaded_rows(spark: SparkSession, store: Warehouse, table: str) -> DataFrame:
    """All rows of a table's batches."""
    held = version_locations(spark, store.database, latest_version(spark, store.database))
    return spark.read.parquet(*sorted(held[table].values()))


def load_batch(spark: SparkSession, store: Warehouse, table: str, batch: str, stage: str, id_name: str = "id") -> int:
    """Add the Parquet rows at ``stage`` to a table as ``batch``; returns them, or 0 if it holds that batch already.

    The first batch sets the columns. Later ones are matched by name, and raise ``ValueError`` before
    anything is written if a column is missing or unexpected. Ids are given anew, in ``id_name``. A load that stops leaves
    nothing behind for readers and can be repeated. Of two that overlap, the later raises ``VersionConflict`` and can be repeated too.
    """
    start = latest_version(spark, store.database)
    places: Locations = {}
    counts: dict[tuple[str, str], int] = {}
    for row in version_parts(spark, store.database, start).collect():
        places.setdefault(row["table_name"], {})[row["partition"]] = row["location"]
        counts[row["table_name"], row["partition"]] = row["row_count"]
    if batch in places.get(table, {}):
        return 0
    first = 1 + sum(count for (name, _), count in counts.items() if name == table)
    rows = stored_row_keys(spark.read.parquet(stage), id_name, first)
    if table in places:
        rows = align_staged(rows, loaded_rows(spark, store, table).schema)
    folder = store.new_build()
    counts[table, batch] = write_parquet(rows, f"{folder}/rows")
    places.setdefault(table, {})[batch] = f"{folder}/rows"
    publish_version(spark, store.database, f"{folder}/version", places, start, counts)
    return counts[table, batch]
