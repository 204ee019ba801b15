"""Bounded samples of labelled rows that models are fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def held_out(parts: int, part: int) -> Column:
    """True for documents kept apart from learning: one in ``parts``, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def labelled_sample(rows: DataFrame, label: str, per_label: int, seed: int = 1) -> list[Row]:
    """At most ``per_label`` rows of each value of ``label``, the same on every run.

    Rows are picked by a hash of ``doc_id``, so the choice depends neither on the order of the
    input nor on how it is dealt over tasks. ``rows`` should have few labels.
    """
    known = rows.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    counts = {row[0]: row[1] for row in known.groupBy(label).count().collect()}
    if not counts:
        return []
    place = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    share = F.create_map(*[F.lit(x) for value, count in counts.items() for x in (value, min(1.0, per_label / count))])
    picked = known.withColumn("_place", place).where(F.col("_place") < share[F.col(label)]).collect()
    taken: dict[object, list[Row]] = {value: [] for value in counts}
    for row in sorted(picked, key=lambda row: (row["_place"], row["doc_id"])):
        if len(taken[row[label]]) < per_label:
            taken[row[label]].append(row)
    return [row for value in sorted(taken) for row in taken[value]]
