"""Directory access and atomic output writes on any Hadoop-compatible file system.

Nothing here deletes or overwrites data. Each output is written once to a staging directory, then
renamed into place with a manifest that records its size. A failed job leaves only its staging
directory behind, and a rerun skips outputs that are already complete.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Mapping
from functools import cached_property
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from affinity.reporting import log
from affinity.runtime import run_concurrently, new_scratch_path

MANIFEST_FILE = "_MANIFEST.json"
STAGING_DIR = "_staging"
DEFAULT_RUN_DATE = "20170401"

Details = Mapping[str, Any]


class IncompleteOutput(OSError):
    """An output directory is missing or only partially written."""


class ConflictingOutput(OSError):
    """A complete output already exists but was built with different inputs or options."""


class Folder:
    """A path on the session's file systems: local, ``hdfs://``, ``s3a://`` and so on."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rpartition("/")[2]

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def create(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._hadoop_path)

    def child_names(self) -> list[str]:
        if not self.exists():
            return []
        return sorted(
            child.getPath().getName()
            for child in self._fs.listStatus(self._hadoop_path)
        )

    def data_file_names(self) -> list[str]:
        return [name for name in self.child_names() if not name.startswith(("_", "."))]

    def set_modified(self, mtime_ms: int) -> None:
        self._fs.setTimes(self._hadoop_path, mtime_ms, -1)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def signature(self) -> str:
        """Return the qualified path and a hash of its file paths, sizes and mtimes, for change detection."""
        digest = 0
        files = self._fs.listFiles(self._hadoop_path, True)
        while files.hasNext():
            status = files.next()
            metadata = f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}"
            digest ^= int.from_bytes(hashlib.sha256(metadata.encode()).digest()[:8])
        return f"{self._fs.makeQualified(self._hadoop_path).toString()}#{digest:016x}"

    def details(self) -> dict[str, Any]:
        """Return the manifest metadata. Raise ``IncompleteOutput`` if the output is missing or partial."""
        manifest_file = self / MANIFEST_FILE
        if not manifest_file.exists():
            reason = (
                f"is incomplete: it has no {MANIFEST_FILE}"
                if self.exists()
                else "does not exist"
            )
            raise IncompleteOutput(f"{self} {reason}")
        manifest = json.loads(manifest_file._read_text())
        # Object stores rename file by file, so the manifest alone does not prove the output is complete.
        actual_bytes = self.size() - manifest_file.size()
        if actual_bytes < manifest["bytes"]:
            raise IncompleteOutput(
                f"{self} is incomplete: {actual_bytes} of {manifest['bytes']} bytes"
            )
        return manifest["details"]

    def is_complete(self) -> bool:
        try:
            self.details()
        except IncompleteOutput:
            return False
        return True

    def publish(
        self,
        write_fn: Callable[["Folder"], Details | None],
        recipe: Details | None = None,
    ) -> None:
        """Write and commit this output with ``write_fn``, unless it is already complete.

        ``write_fn`` receives a staging directory and may return metadata for the manifest. ``recipe``
        describes the inputs and options; a complete output built with different ones raises
        ``ConflictingOutput``. Two jobs must not publish to the same path concurrently.
        """
        if self.is_complete():
            if recipe and (existing_recipe := self.details()["recipe"]) != recipe:
                raise ConflictingOutput(
                    f"{self} was made with {existing_recipe}, not with {recipe}"
                )
            log.info("Keeping %s, which is complete", self)
            return
        if self.exists():
            raise IncompleteOutput(
                f"{self} is in the way: it exists but is not a complete output"
            )
        parent = Folder(
            self.spark, self._fs.makeQualified(self._hadoop_path).getParent().toString()
        )
        staging_dir = parent / f"{STAGING_DIR}/{self.name}-{uuid.uuid4().hex}"
        details = {**(write_fn(staging_dir) or {}), "recipe": recipe}
        (staging_dir / MANIFEST_FILE)._write_text(
            json.dumps({"bytes": staging_dir.size(), "details": details})
        )
        if self.exists() or not self._fs.rename(
            staging_dir._hadoop_path, self._hadoop_path
        ):
            raise OSError(f"could not rename {staging_dir} to {self}")
        log.info("Wrote %s", self)

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(f"{self.path}/")

    @cached_property
    def _fs(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _write_text(self, text: str) -> None:
        stream = self._fs.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class DatedOutputs:
    """The outputs of one run date, each in a ``<name>_<run_date>`` directory.

    ``recipe`` records the inputs and options, so a rerun with different ones is not mistaken for a restart.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str | None, run_date: str, **recipe: Any
    ):
        if not re.fullmatch(r"[0-9A-Za-z_-]+", run_date):
            raise ValueError(
                f"a run date holds only letters, digits, - and _, not {run_date!r}"
            )
        self.parent = resolve_output_folder(spark, out_dir)
        self.run_date = run_date
        self.recipe = recipe

    def folder(self, name: str) -> Folder:
        return self.parent / f"{name}_{self.run_date}"

    def publish(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        return publish_table(self.folder(name), build_fn, self.recipe)

    def publish_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish several tables concurrently, each under its name."""

        def make_publish_task(name: str) -> Callable[[], DataFrame]:
            return lambda: self.publish(name, lambda: tables[name])

        return dict(
            zip(
                tables,
                run_concurrently(self.parent.spark, *map(make_publish_task, tables)),
            )
        )


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> Folder:
    """Return the job's output directory: ``out_dir`` if set, otherwise a new path on shared scratch storage."""
    return Folder(spark, out_dir or new_scratch_path(spark, "run"))


def publish_table(
    folder: Folder, build_fn: Callable[[], DataFrame], recipe: Details | None = None
) -> DataFrame:
    """Publish a Parquet table and read it back. ``build_fn`` runs only if the table has to be written."""

    def write_parquet(staging_dir: Folder) -> dict[str, Any]:
        df = build_fn()
        df.write.parquet(staging_dir.path)
        return {"schema": df.schema.toDDL()}

    folder.publish(write_parquet, recipe)
    return read_table(folder)


def read_table(folder: Folder) -> DataFrame:
    return folder.spark.read.schema(folder.details()["schema"]).parquet(folder.path)
