"""CSV exports published to a fixed path for downstream consumers.

An export is staged in its own directory, and its part files move to the fixed path only on publish.
Part files are tracked by name, so other files at that path are never modified.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from cartwheel.sources import filesystem
from cartwheel.sources.csv_files import read_typed_csv, write_csv

# Spark includes the same UUID in the name of every part file from a single write.
_WRITE_ID_PATTERN = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")


@dataclass(frozen=True)
class Export:
    """Export metadata: the target directory name, the header, and a glob for the part files."""

    place: str
    header: Sequence[str]
    parts: str

    @classmethod
    def write(
        cls, df: DataFrame, folder: str, target_name: str, header: Sequence[str]
    ) -> Export:
        """Write the DataFrame to a new staging directory and return the export metadata."""
        if not re.fullmatch(r"[^_./:][^/:]*", target_name):
            raise ValueError(f"{target_name!r} cannot name the folder of an export")
        write_csv(df.toDF(*header), folder)
        (part_file,) = filesystem.list_names(df.sparkSession, folder, "part-*", last=1)
        return cls(
            target_name, header, f"part-*{_WRITE_ID_PATTERN.search(part_file)[0]}*"
        )

    def lies_in(self, spark: SparkSession, folder: str) -> bool:
        """Return whether `folder` contains any of this export's part files."""
        return bool(filesystem.list_names(spark, folder, self.parts, last=1))

    def read(
        self, spark: SparkSession, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read this export's part files from `folders`, restoring the column names in `schema`."""
        csv_schema = StructType(
            [StructField(h, f.dataType) for h, f in zip(self.header, schema)]
        )
        paths = list(map(filesystem.literal, folders))
        return read_typed_csv(spark, paths, csv_schema, pathGlobFilter=self.parts).toDF(
            *schema.names
        )
