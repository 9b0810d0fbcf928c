"""Plain partitioned Parquet tables with safe per-partition overwrites.

There is no extra metadata, so ``spark.read.parquet(path)`` works, including partition pruning.
Spark's built-in overwrite deletes a partition before its replacement is in place. Here the new
partition is staged first and then swapped in, and the old one is archived (see ``folders``).
"""

from collections.abc import Iterable
from posixpath import split
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from rollwatch.sources.files import literal_path
from rollwatch.sources.folders import Folder


class PartitionedTable:
    """A Parquet table at ``path`` with Hive-style ``<column>=<value>`` partition directories."""

    def __init__(self, spark: SparkSession, path: str, column: str):
        self.spark = spark
        self.path = path
        self.column = column
        self._folder = Folder(spark, path)

    def read(self, schema: StructType | str | None = None, **options: str) -> DataFrame:
        """Read all rows. With a ``schema``, a table with no data yet is empty, not an error."""
        reader = self.spark.read.options(**options)
        path = literal_path(self.path)
        if schema is None:
            return reader.parquet(path)
        return reader.schema(schema).parquet(
            *[path] * self._folder.files.exists(self.path)
        )

    def partitions(self, *subpartition_columns: str) -> list[tuple[str, ...]]:
        """List the partition values as strings, without opening any files."""
        levels = [f"{column}=*" for column in (self.column, *subpartition_columns)]
        paths = self._folder.files.glob("/".join([literal_path(self.path), *levels]))
        return [
            tuple(map(_parse_partition_value, path.split("/")[-len(levels) :]))
            for path in paths
        ]

    def write_partitions(self, df: DataFrame, *subpartition_columns: str) -> set[str]:
        """Overwrite or add only the partitions present in ``df``, and return their values."""
        with self._folder.staging() as staging_path:
            df.write.partitionBy(self.column, *subpartition_columns).parquet(
                staging_path
            )
            names = self._folder.files.names(staging_path, f"{self.column}=")
            self._folder.put({name: f"{staging_path}/{name}" for name in names})
        return set(map(_parse_partition_value, names))

    def write_partition(
        self, writer: DataFrameWriter, value: int | str, alone: bool = False
    ) -> None:
        """Overwrite or add one partition, even if empty. With ``alone``, replace the whole table.

        ``value`` must be a number or a URL-encoded string.
        """
        name = f"{self.column}={quote(str(value), safe='+')}"
        folder = self._folder
        entry, subpath = name, ""
        if alone:
            parent, entry = split(folder.files.absolute(self.path))
            folder = Folder(self.spark, parent)
            subpath = f"/{name}"
        with folder.staging() as staging_path:
            writer.parquet(staging_path + subpath)
            folder.put({entry: staging_path})

    def set_aside(self, values: Iterable[str]) -> None:
        """Archive the partitions with the given values, removing them from the table."""
        if values_to_archive := set(values):
            names = self._folder.names(f"{self.column}=")
            self._folder.set_aside(
                name
                for name in names
                if _parse_partition_value(name) in values_to_archive
            )


def _parse_partition_value(dir_name: str) -> str:
    return unquote(dir_name.partition("=")[2])
