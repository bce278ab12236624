"""Intermediate tables kept in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from phreatic.session import ensure_checkpoint_dir, written

__all__ = ["stored", "written"]


def stored(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and read them from shared storage from then on.

    A lost executor then costs a re-read, and later steps see exactly the same rows.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint(eager=True)
