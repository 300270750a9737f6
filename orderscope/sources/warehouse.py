"""A versioned, file-based warehouse with atomic publishes.

Every run writes each table into a fresh folder of its own
(``<root>/<layer>/<table>/run=<run_id>``) and, only after all tables of the
run are written and checked, records a manifest
(``<root>/_manifests/<run_id>``) naming them.  Readers resolve a table
through the newest complete manifest that lists it.  So:

* a publish is all-or-nothing: a run that stops midway leaves no manifest
  and readers keep seeing the previous tables;
* a rerun never appends: it publishes a complete new version of each table;
* nothing is deleted; old versions can be expired by an operator.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

LAYERS = ("raw", "staging", "analytics")


def new_run_id() -> str:
    """Sortable, unique run id: nanosecond time plus a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Tables under ``root`` in the layers raw, staging and analytics."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifests"

    def version_path(self, layer: str, name: str, run_id: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer: {layer}")
        return f"{self.root}/{layer}/{name}/run={run_id}"

    def write_version(self, df: DataFrame, layer: str, name: str, run_id: str) -> str:
        """Write ``df`` as a new version of a table; not visible until committed."""
        return self.write_counted(df, layer, name, run_id)[0]

    def write_counted(self, df: DataFrame, layer: str, name: str, run_id: str,
                      partition_by: tuple[str, ...] = ()) -> tuple[str, int]:
        """Write a new version and return its path and row count.

        The count is observed while the rows are written, so it costs no
        second pass over the data.  ``partition_by`` lays the table out in
        folders per value of those columns, so readers filtering on them
        read only the matching folders.
        """
        path = self.version_path(layer, name, run_id)
        seen = Observation(f"rows_{layer}_{name}")
        writer = df.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path, int(seen.get["n"])

    def commit(self, run_id: str, tables: Mapping[tuple[str, str], tuple[str, int]]) -> None:
        """Publish written versions: ``{(layer, name): (path, row_count)}``."""
        rows = [(run_id, layer, name, path, int(n), len(tables))
                for (layer, name), (path, n) in tables.items()]
        schema = "run_id string, layer string, name string, path string, row_count long, n_tables int"
        (self.spark.createDataFrame(rows, schema).coalesce(1)
         .write.mode("errorifexists").json(f"{self.manifest_path}/{run_id}"))

    def _manifests(self) -> DataFrame | None:
        schema = ("run_id string, layer string, name string, path string, "
                  "row_count long, n_tables int")
        try:
            m = self.spark.read.schema(schema).option("recursiveFileLookup", "true").json(self.manifest_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        complete = Window.partitionBy("run_id")
        return (m.withColumn("_n", F.count(F.lit(1)).over(complete))
                .where(F.col("_n") == F.col("n_tables")).drop("_n"))

    def current(self) -> DataFrame | None:
        """One row per published table: its newest committed version."""
        m = self._manifests()
        if m is None:
            return None
        newest = Window.partitionBy("layer", "name").orderBy(F.col("run_id").desc())
        return (m.withColumn("_r", F.row_number().over(newest))
                .where(F.col("_r") == 1).drop("_r"))

    def current_path(self, layer: str, name: str) -> str | None:
        cur = self.current()
        if cur is None:
            return None
        row = cur.where((F.col("layer") == layer) & (F.col("name") == name)).select("path").first()
        return row["path"] if row else None

    def read(self, layer: str, name: str) -> DataFrame:
        """Read the published version of a table."""
        path = self.current_path(layer, name)
        if path is None:
            raise LookupError(f"{layer}.{name} has not been published under {self.root}")
        return self.spark.read.parquet(path)
