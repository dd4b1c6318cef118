"""Lineage columns stamped on layer tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.schemas import BRONZE_LAYER


def ingest_lineage(df: DataFrame, source_system: str, as_of: datetime, layer: str = BRONZE_LAYER) -> DataFrame:
    """Add ingested_at (one run time), source_system and layer."""
    return df.withColumns(
        {
            "ingested_at": F.lit(as_of).cast("timestamp"),
            "source_system": F.lit(source_system),
            "layer": F.lit(layer),
        }
    )


def processing_lineage(df: DataFrame, as_of: datetime | Column, layer: str | None = None) -> DataFrame:
    """Add processed_at, a run time or a column that holds it, and, when given, the layer label."""
    cols = {"processed_at": F.lit(as_of).cast("timestamp")}
    if layer is not None:
        cols["layer"] = F.lit(layer)
    return df.withColumns(cols)
