"""An exactly-once outbox of JSON messages that loaders read as plain files."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filedocket.schemas import create_literal_df
from filedocket.sinks.folder import Folder

_OUTBOX_DIR = "outbox"
_METADATA_NAME = "_notes"


class Outbox:
    """The directory ``<base_path>/outbox``, which contains only one numbered subdirectory per delivery.

    Each delivery is staged next to the outbox, together with the producer's progress metadata, and then
    committed with a single rename. After a failure, the messages and the metadata are therefore either
    both present or both missing. The file system must support atomic directory renames.
    """

    def __init__(self, spark: SparkSession, base_path: str, schema: StructType) -> None:
        self._spark = spark
        self._home = Folder(spark, base_path)
        self._schema = schema

    def deliveries(self) -> int:
        """Return the number of committed deliveries."""
        return len(self._subfolders())

    def notes(self) -> dict:
        """Return the metadata of the latest delivery, or an empty dict if there is none."""
        delivery_dirs = self._subfolders()
        return (
            json.loads(self._home.read_text(f"{delivery_dirs[-1]}/{_METADATA_NAME}"))
            if delivery_dirs
            else {}
        )

    def deliver(self, messages_df: DataFrame, metadata: dict) -> None:
        """Atomically commit a delivery with one JSON line per row of ``messages_df``."""
        delivery_dir = f"{_OUTBOX_DIR}/v{self.deliveries():010d}"
        with self._home.staging() as staging_dir:
            messages_df.write.json(self._home.path_of(staging_dir))
            self._home.write_text(
                f"{staging_dir}/{_METADATA_NAME}", json.dumps(metadata)
            )
            self._home.install(staging_dir, delivery_dir)

    def read(self) -> DataFrame:
        """Read all committed messages, as a loader would see them."""
        if not self.deliveries():
            return create_literal_df(self._spark, [], self._schema)
        path = self._home.path_of(_OUTBOX_DIR)
        return self._spark.read.json(
            path, self._schema, mode="FAILFAST", recursiveFileLookup=True
        )

    def _subfolders(self) -> list[str]:
        return [
            f"{_OUTBOX_DIR}/{name}"
            for name in self._home.names(_OUTBOX_DIR)
            if name.removeprefix("v").isdigit()
        ]
