"""Cutting lineage after an expensive reduction."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.session import shared_folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and reuse it.

    The rows go to the shared checkpoint folder and the lineage is cut, so a
    lost executor never forces a recomputation from the source.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def write_shared(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, as a compressed Parquet table: for rows that carry whole texts."""
    path = f"{shared_folder(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_numbered(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`write_shared`, with a column ``name`` that tells all rows apart, equal ones too.

    The numbers are stored with the rows, so they stay the same however often the table is read.
    """
    return write_shared(df.withColumn(name, F.monotonically_increasing_id()))
