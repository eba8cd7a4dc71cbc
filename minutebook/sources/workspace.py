"""The root folder for a deployment's tables, topics and checkpoints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from minutebook.schemas import MESSAGE
from minutebook.sources.catalog import TableLayout, get_layout
from minutebook.sources.scratch import scratch_folder
from minutebook.sources.table import Clock, Table
from minutebook.sources.topic import Topic, open_topic


class Workspace:
    """Resolves storage locations under ``root``, by default a new scratch folder deleted on application exit.

    ``path_overrides`` maps individual paths, such as ``tables/events`` or ``topics/raw_messages``, to other locations.
    With a ``clock``, tables enforce their TTL automatically.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        shards: int | None = None,
        path_overrides: Mapping[str, str] | None = None,
        clock: Clock | None = None,
    ) -> None:
        self.spark = spark
        self.root = root or scratch_folder(spark)
        self.shards = shards
        self.clock = clock
        self._elsewhere = path_overrides or {}

    def path(self, relative_path: str) -> str:
        """Resolve ``relative_path`` against the root, unless it has an override."""
        return self._elsewhere.get(relative_path, f"{self.root}/{relative_path}")

    def table(self, name: str, layout: TableLayout | None = None) -> Table:
        """Open the table ``name``, using its catalog layout unless ``layout`` is given."""
        return Table(
            self.spark,
            self.path(f"tables/{name}"),
            layout or get_layout(name),
            self.shards,
            self.clock,
        )

    def topic(self, name: str, schema: StructType = MESSAGE) -> Topic:
        """Open the topic ``name``."""
        return open_topic(self.spark, self.path(f"topics/{name}"), schema)

    def checkpoint(self, job: str) -> str:
        """Return the checkpoint location of the streaming ``job``."""
        return self.path(f"checkpoints/{job}")
