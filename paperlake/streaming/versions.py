"""Tables that are published again and again while others read them.

Every publication is a numbered folder of its own.  It counts once Spark has
marked it as complete, so a reader always finds a whole table: the newest
complete one.  One writer at a time publishes to a place.
"""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from paperlake.files import filesystem

_PREFIX = "version="


def _versions(dest: str) -> list[int]:
    store, base = filesystem(dest)
    found = store.get_file_info(fs.FileSelector(base, allow_not_found=True))
    return sorted(int(f.base_name[len(_PREFIX):]) for f in found if f.base_name.startswith(_PREFIX))


def _path(dest: str, version: int) -> str:
    return f"{dest.rstrip('/')}/{_PREFIX}{version}"


def _complete(path: str) -> bool:
    store, base = filesystem(path)
    return store.get_file_info(f"{base}/_SUCCESS").type == fs.FileType.File


class Publisher:
    """Publishes versions to ``dest``, and deletes its own old ones.

    The last ``keep`` stay for readers that have begun with them; versions of
    other publishers are never touched.
    """

    def __init__(self, dest: str, keep: int = 3):
        self.dest, self.keep = dest, keep
        self._made: list[str] = []

    def publish(self, table: DataFrame) -> int:
        """Write ``table`` as the next version and return its number."""
        version = max(_versions(self.dest), default=0) + 1
        path = _path(self.dest, version)
        table.write.parquet(path)
        self._made.append(path)
        if len(self._made) > self.keep:
            store, base = filesystem(self._made.pop(0))
            store.delete_dir(base)
        return version


def read_published(spark: SparkSession, dest: str) -> DataFrame:
    """The newest complete version; fails if there is none."""
    for version in reversed(_versions(dest)):
        if _complete(_path(dest, version)):
            return spark.read.parquet(_path(dest, version))
    raise FileNotFoundError(f"nothing has been published to {dest}")
