"""CSV outputs at fixed paths, for consumers that do not use this library."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.schema import Table
from starmart.sources.csv_files import read_csv, write_csv
from starmart.sources.files import Folder

RUNS_DIR = "_runs"


class CsvOutputs:
    """Publish each table of a run to ``<root>/<table>``, replacing the previous output.

    Tables are written to a staging folder and moved into place once all are complete. Replaced
    outputs are archived under ``_runs``, which readers ignore; the owner must clean them up.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root).path
        self.tables: dict[str, Table] = {}
        self._run = f"{self.root}/{RUNS_DIR}/{uuid.uuid4().hex[:12]}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame) -> None:
        write_csv(df, f"{self._run}/{name}")
        self.tables[name] = Table(name, df.schema)

    def publish(self) -> None:
        for name in self.tables:
            if (previous_output := Folder(self.spark, self.path(name))).exists():
                previous_output.move_to(f"{self._run}/replaced-{name}")
            Folder(self.spark, f"{self._run}/{name}").move_to(self.path(name))

    def read(self, name: str) -> DataFrame:
        return read_csv(self.spark, self.path(name), self.tables[name])
