"""Bringing stored national counts up to a newly published edition.

The counts are kept per cell: sex, name and year as published, with their
births.  Both editions are summed side by side, which shows every cell that was
added, revised or withdrawn.  Only the parts of the stored table that hold such
cells are rewritten, and they change in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.session import store
from natalis.sources.parted import PartedTable, spread

CELL = ["sexe", "preusuel", "annais"]
EDITION_PARTS = 64  # of a stored table; more keep the parts of a very large one small


def counts_table(spark: SparkSession, table_dir: str, n_parts: int = EDITION_PARTS) -> PartedTable:
    """The table that keeps one row per cell."""
    return PartedTable(spark, table_dir, "sexe string, preusuel string, annais string, births bigint",
                       spread(n_parts, *CELL))


def count_cells(rows: DataFrame) -> DataFrame:
    """Births per cell of extract rows; missing counts are 0 and repeated rows add up."""
    return rows.groupBy(*CELL).agg(F.sum(F.coalesce("nombre", F.lit(0))).cast("bigint").alias("births"))


def compare_editions(old: DataFrame, new: DataFrame) -> DataFrame:
    """``sexe, preusuel, annais, status, old_births, new_births`` of the cells that differ.

    Status is 'added', 'withdrawn' or 'revised'.  Missing sexes, names and years
    are values of their own.
    """
    none = F.lit(None).cast("bigint")
    both = old.select(*CELL, F.col("births").alias("old_births"), none.alias("new_births")).unionByName(
        new.select(*CELL, none.alias("old_births"), F.col("births").alias("new_births")))
    cells = both.groupBy(*CELL).agg(F.max("old_births").alias("old_births"), F.max("new_births").alias("new_births"))
    status = (F.when(F.col("old_births").isNull(), "added").when(F.col("new_births").isNull(), "withdrawn")
              .when(F.col("old_births") != F.col("new_births"), "revised"))
    return cells.select(*CELL, status.alias("status"), "old_births", "new_births").where("status IS NOT NULL")


def apply_edition(edition: DataFrame, counts: PartedTable) -> DataFrame:
    """Make the stored counts equal ``edition`` (extract rows) and return the changes, which are stored too.

    The changes are written first, so they are on record when the table changes.
    Applying an edition again finds no changes and writes nothing to the table.
    """
    new = count_cells(edition)
    changes = store(compare_editions(counts.rows(), new), "edition_changes")
    parts = counts.parts_of(changes)
    counts.replace(parts, new.where(counts.part.isin(parts)))
    return changes
