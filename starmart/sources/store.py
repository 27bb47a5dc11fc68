"""A versioned table store that publishes all its tables in one atomic commit.

Every write goes to a new subfolder. Publishing adds a small JSON manifest under ``_versions`` that
lists the subfolders of each table, and readers use the latest manifest. An interrupted job
therefore leaves the previous version intact, and nothing is ever overwritten or deleted.
"""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.errors import ConcurrentPublishError, InputError
from starmart.sources.files import Folder

VERSIONS_DIR = "_versions"
# Hive-style naming lets Spark read the year partitions of several writes as one table.
WRITE_PREFIX = "write=v"


@dataclass(frozen=True)
class TableEntry:
    """A table's manifest entry. Paths inside the store are relative to its root."""

    paths: list[str]
    schema: dict | None = None
    partition_by: str | None = None


class TableStore:
    """The latest published version of a store, plus the changes staged through this instance.

    ``marks`` holds metadata published with the tables, such as which inputs have already been
    loaded. A store supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, versions: str = VERSIONS_DIR):
        self.spark = spark
        self.root = Folder(spark, root).path
        self.version = 0
        self.entries: dict[str, TableEntry] = {}
        self.marks: dict[str, object] = {}
        self._versions = Folder(spark, f"{self.root}/{versions}")
        if manifest_names := self._versions.names():
            manifest = json.loads(self._versions.read_text(manifest_names[-1]))
            self.version = manifest["version"]
            self.entries = {
                name: TableEntry(entry["paths"], entry["schema"], entry["partition_by"])
                for name, entry in manifest["entries"].items()
            }
            self.marks = manifest["marks"]

    def __contains__(self, name: str) -> bool:
        return name in self.entries

    def paths(self, name: str) -> list[str]:
        """Return the absolute paths of a table's files and folders."""
        if name not in self:
            raise InputError(f"{self.root} has no published {name}")
        return [self._absolute(path) for path in self.entries[name].paths]

    def read(self, name: str, paths: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of a table or a subset of its ``paths``, unaffected by later writes."""
        paths = self.paths(name) if paths is None else list(paths)
        entry = self.entries[name]
        schema = StructType.fromJson(entry.schema)
        reader = self.spark.read.format("parquet").schema(schema)
        if entry.partition_by:
            reader = reader.option("basePath", f"{self.root}/{name}")
        return reader.load(paths).select(*schema.names)

    def clear(self) -> None:
        """Start the next version with no tables or metadata."""
        self.entries, self.marks = {}, {}

    def new_folder(self, name: str) -> str:
        """Return a unique folder path for the next write to a table."""
        return f"{self.root}/{name}/{WRITE_PREFIX}{self.version + 1}-{uuid.uuid4().hex[:12]}"

    def link(self, name: str, path: str, schema: StructType | None = None) -> None:
        """Register existing files, such as a Parquet table or a model, without copying them."""
        folder = Folder(self.spark, path)
        if not folder.exists():
            raise InputError(f"{path} does not exist")
        self.entries[name] = TableEntry(
            [self._relative(folder.path)], schema and schema.jsonValue()
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        keep: Sequence[str] = (),
        partition_by: str | None = None,
        options: Mapping[str, object] | None = None,
    ) -> None:
        """Write ``df`` as Parquet, replacing all of the table's paths except those in ``keep``."""
        folder = self.new_folder(name)
        df.write.options(**(options or {})).parquet(folder, partitionBy=partition_by)
        written_paths = [folder]
        if partition_by:
            written_paths = [
                f"{folder}/{partition}"
                for partition in Folder(self.spark, folder).names()
            ]
        paths = [self._relative(path) for path in (*keep, *written_paths)]
        self.entries[name] = TableEntry(
            paths, df.schema.jsonValue(), partition_by=partition_by
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to an unpartitioned table, creating it if needed."""
        self.replace(name, df, keep=self.paths(name) if name in self else ())

    def publish(self) -> None:
        """Atomically make all staged changes visible to readers."""
        entries = {name: asdict(entry) for name, entry in sorted(self.entries.items())}
        manifest = {
            "version": self.version + 1,
            "entries": entries,
            "marks": self.marks,
        }
        try:
            self._versions.create_text(
                f"{self.version + 1:010d}.json", json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentPublishError(
                f"{self.root} has changed since it was opened"
            ) from error
        self.version += 1

    def is_intact(self) -> bool:
        """Return whether every referenced path still exists."""
        paths = (path for name in self.entries for path in self.paths(name))
        return all(Folder(self.spark, path).exists() for path in paths)

    def unused_folders(self) -> list[str]:
        """List folders orphaned by older versions or unfinished jobs, for the owner to clean up."""
        paths = (path for entry in self.entries.values() for path in entry.paths)
        referenced_folders = {tuple(path.split("/")[:2]) for path in paths}
        return [
            f"{self.root}/{name}/{write_folder}"
            for name in Folder(self.spark, self.root).names()
            for write_folder in Folder(self.spark, f"{self.root}/{name}").names()
            if write_folder.startswith(WRITE_PREFIX)
            and (name, write_folder) not in referenced_folders
        ]

    def _relative(self, path: str) -> str:
        return path.removeprefix(f"{self.root}/")

    def _absolute(self, path: str) -> str:
        return path if ":/" in path else f"{self.root}/{path}"
