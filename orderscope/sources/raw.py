"""Readers for the raw tables.

Each table is read by column name and cast to its declared type; columns the
schema does not declare are kept as they come.  Parquet and CSV exports are
both supported; CSV is read as text by header and then cast by name, since
Spark applies a CSV schema by position.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import RAW_SCHEMAS, RAW_TABLES

# CSV tables whose free-text fields may hold quoted line breaks.
_MULTILINE_CSV = {"order_reviews"}


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast declared columns by name; keep extra columns; add missing ones as NULL."""
    schema = RAW_SCHEMAS[name]
    present = set(df.columns)
    cols = [
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    extra = [F.col(c) for c in df.columns if c not in schema.fieldNames()]
    return df.select(*cols, *extra)


def read_raw(spark: SparkSession, folder: str, name: str, fmt: str = "parquet",
             file_stem: str | None = None, keep_extra: bool = True) -> DataFrame:
    """Read one raw table ``<folder>/<stem>.<fmt>`` with its declared schema.

    With ``keep_extra`` (the default) the file's own schema is read first and
    undeclared columns are kept.  Without it, Parquet is read directly with
    the declared schema: no footer inference, only declared columns, and a
    file whose types disagree with the declaration fails the job.
    """
    if name not in RAW_SCHEMAS:
        raise ValueError(f"unknown raw table: {name}")
    path = f"{folder.rstrip('/')}/{file_stem or name}.{fmt}"
    if fmt == "parquet" and not keep_extra:
        return spark.read.schema(RAW_SCHEMAS[name]).parquet(path)
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        reader = spark.read.option("header", True).option("escape", '"')
        if name in _MULTILINE_CSV:
            reader = reader.option("multiLine", True)
        df = reader.csv(path)
    else:
        raise ValueError(f"unsupported format: {fmt}")
    return conform(df, name)


def read_raw_tables(spark: SparkSession, folder: str, names: Iterable[str] = RAW_TABLES,
                    fmt: str = "parquet", file_stems: Mapping[str, str] | None = None
                    ) -> dict[str, DataFrame]:
    """Read several raw tables; ``file_stems`` maps table names to file names."""
    stems = file_stems or {}
    return {n: read_raw(spark, folder, n, fmt, stems.get(n)) for n in names}


class RawTables:
    """Lazy accessor for the raw tables of one export folder.

    Tables are read with their declared columns only (see :func:`read_raw`),
    which is what every analytical job needs.
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet", keep_extra: bool = False):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt
        self.keep_extra = keep_extra
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.folder, name, self.fmt, keep_extra=self.keep_extra)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self[name]
        raise AttributeError(name)
