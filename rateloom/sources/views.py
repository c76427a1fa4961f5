"""Published results, which dashboards and ad hoc SQL load by name."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rateloom import files
from rateloom.sources.tables import write_parquet

_VERSION_MARKER = "_VERSION_"

RETAINED_VERSIONS_SETTING = "spark.rateloom.keptVersions"
DEFAULT_RETAINED_VERSIONS = 10


class UnknownViewError(ValueError):
    """Raised when no view with the given name has been published."""


@dataclass(frozen=True)
class ViewStore:
    """Named, versioned Parquet views under one root directory, with a single writer per view.

    Each version is written to its own directory and committed with a marker file, so readers always see a complete
    version, even during a publish or after a failed one. The latest ``spark.rateloom.keptVersions`` versions are
    retained; beyond that, the oldest version's directory is reused.
    """

    spark: SparkSession
    root: str

    def publish(self, name: str, df: DataFrame) -> None:
        """Publish ``df`` as the new version of the view. It may be derived from the current version."""
        version_dirs = self._folders(name)
        version = max(version_dirs, default=0) + 1
        max_versions = max(
            2,
            int(
                self.spark.conf.get(
                    RETAINED_VERSIONS_SETTING, str(DEFAULT_RETAINED_VERSIONS)
                )
            ),
        )
        free_slots = (
            slot
            for index in range(max_versions)
            if (slot := f"slot{index}") not in version_dirs.values()
        )
        path = f"{self.root}/{name}/{next(free_slots, None) or version_dirs[min(version_dirs)]}"
        write_parquet(df, path)
        files.write_marker(
            self.spark, f"{path}/{_VERSION_MARKER}{version}", df.schema.json()
        )

    def upsert(self, name: str, updates: DataFrame, key: Sequence[str]) -> None:
        """Idempotently upsert ``updates``, replacing all rows with a matching key and keeping the rest.

        This rewrites the whole view. It suits views with a few rows per series, most of which change every cycle anyway.
        """
        if self.is_published(name):
            unchanged_rows = self.load(name).join(
                updates.select(*key).distinct(), list(key), "left_anti"
            )
            updates = updates.unionByName(unchanged_rows).hint("rebalance")
        self.publish(name, updates)

    def is_published(self, name: str) -> bool:
        return self.version(name) > 0

    def version(self, name: str) -> int:
        """Return the view's current version number, or 0 if it has never been published."""
        return max(self._folders(name), default=0)

    def load(self, name: str) -> DataFrame:
        if not (version_dirs := self._folders(name)):
            raise UnknownViewError(
                f"No view named {name!r} is published under {self.root}."
            )
        path = f"{self.root}/{name}/{version_dirs[max(version_dirs)]}"
        # The marker stores the schema, which avoids a schema inference job.
        schema_json = files.read_marker(
            self.spark, f"{path}/{_VERSION_MARKER}{max(version_dirs)}"
        )
        reader = (
            self.spark.read.schema(StructType.fromJson(json.loads(schema_json)))
            if schema_json
            else self.spark.read
        )
        return reader.parquet(path)

    def register(self, *names: str) -> None:
        """Register the current version of each view as a SQL temporary view of the same name."""
        for name in names:
            self.load(name).createOrReplaceTempView(name)

    def _folders(self, name: str) -> dict[int, str]:
        """Map each committed version to its directory name."""
        if not name.isidentifier():
            raise UnknownViewError(f"{name!r} is not a valid view name.")
        markers = files.glob_paths(
            self.spark, f"{self.root}/{name}/slot*/{_VERSION_MARKER}*"
        )
        return {
            int(path.rpartition(_VERSION_MARKER)[2]): path.split("/")[-2]
            for path in markers
        }
