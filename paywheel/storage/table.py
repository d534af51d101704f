"""Versioned Parquet tables with atomic writes.

Plain Parquet cannot be updated, and overwriting a directory that is being read destroys it. Each write therefore goes
to a new directory and is committed by a numbered manifest in ``_versions`` that lists the table's current directories.
Nothing is overwritten or deleted: a failed write leaves the current version unchanged, and older versions remain
readable. A table supports one writer at a time; a concurrent writer fails with a version number conflict.
"""

import dataclasses
import json
import logging
import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paywheel.operators.columns import bind_by_position, require_same_columns
from paywheel.operators.relational import union_all
from paywheel.operators.updates import AFFECTED
from paywheel.session import override_settings
from paywheel.storage.files import FileSet, list_files
from paywheel.storage.folder import Folder

log = logging.getLogger(__name__)

Transformation = Callable[[DataFrame], DataFrame]

# Extracts the name of the write directory from a data path.
_WRITE_FOLDER_PATTERN = ".*/data/([0-9a-f]{32})"
# Without this, a task buffers all its rows to sort them by partition, even if they belong to a single partition.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


class WriteId(NamedTuple):
    """Idempotency key for a write. Sequence numbers must increase for each writer."""

    writer: str
    sequence: int = 0


class Part(NamedTuple):
    """A directory of Parquet files. Adopted parts are externally managed and may gain files; others are immutable."""

    location: str
    partition: str | None = None
    adopted: bool = False


@dataclass(frozen=True)
class Version:
    """A table snapshot after one commit. ``added`` holds the new ``parts``, and ``facts`` the commit metadata."""

    number: int
    schema: StructType
    parts: tuple[Part, ...] = ()
    added: tuple[Part, ...] = ()
    # Files within the parts that are logically deleted because their rows were rewritten.
    retired: FileSet | None = None
    facts: Mapping[str, Any] = field(default_factory=dict)
    # Maps each writer to its last sequence number and the version committed by that write.
    writers: Mapping[str, Sequence[int]] = field(default_factory=dict)

    @property
    def rows_affected(self) -> int:
        """Number of rows written or, for an update, number of rows matched."""
        return self.facts.get("rows_affected", 0)

    def to_json(self) -> str:
        """Serialize this version to a JSON manifest."""
        return json.dumps({**vars(self), "schema": self.schema.jsonValue()})

    @classmethod
    def from_json(cls, text: str) -> "Version":
        """Deserialize a manifest produced by ``to_json``."""
        manifest = json.loads(text)
        parts = {
            name: tuple(Part(*part) for part in manifest[name])
            for name in ("parts", "added")
        }
        # Backward compatibility: version 0.1 of the library listed all retired files under a different key.
        names, location = manifest.pop("retired", None) or (
            manifest.pop("retired_files", []),
            None,
        )
        retired = FileSet(names, location) if names or location else None
        return cls(
            retired=retired,
            **{**manifest, **parts, "schema": StructType.fromJson(manifest["schema"])},
        )


class Table:
    """A versioned table at ``location``. The first write creates the table and sets its schema."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)
        self._versions = Folder(spark, f"{location}/_versions")
        self.location = self._folder.location
        self._last_seen: Version | None = None

    def latest(self) -> Version | None:
        """Return the latest version, or ``None`` if nothing has been committed yet."""
        if not self._last_seen and not self._folder.exists():
            return None
        # Version numbers are contiguous, so an exponential search from the cached one avoids a directory listing.
        number = self._last_seen.number if self._last_seen else 0
        step = 1
        while step:
            if self._versions.has(_file_name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        self._last_seen = self.version(number) if number else None
        return self._last_seen

    def version(self, number: int) -> Version:
        """Return the version with the given number. Numbering starts at 1."""
        if self._last_seen and self._last_seen.number == number:
            return self._last_seen
        return Version.from_json(self._versions.read_text(_file_name(number)))

    def current(self) -> Version:
        """Return the latest version, raising ``FileNotFoundError`` if the table does not exist."""
        if version := self.latest():
            return version
        raise FileNotFoundError(f"no table at {self.location}")

    def content(self, schema: StructType) -> Version:
        """Return the latest version, treating plain Parquet at this location as a single part with ``schema``."""
        return self.latest() or Version(0, schema, (Part(self.location, adopted=True),))

    def history(self) -> list[Version]:
        """Return all versions, oldest first."""
        return [self.version(number + 1) for number in range(self.current().number)]

    def find(self, write_id: WriteId | None) -> Version | None:
        """Return the writer's last version if ``write_id`` is already committed, otherwise ``None``."""
        latest = write_id and self.latest()
        if not latest or write_id.writer not in latest.writers:
            return None
        sequence, number = latest.writers[write_id.writer]
        return self.version(number) if sequence >= write_id.sequence else None

    def read(
        self, version: Version | None = None, parts: Sequence[Part] | None = None
    ) -> DataFrame:
        """Read a version (the latest by default), optionally limited to ``parts``. Later writes are not visible."""
        version = version or self.current()
        return self._scan(version, version.parts if parts is None else parts)

    def read_with_files(self, version: Version | None = None) -> DataFrame:
        """Read a version, adding the ``file_path`` and ``file_size`` of each row's source file."""
        version = version or self.current()
        return self._scan(version, version.parts, with_files=True)

    def read_partition(self, partition: str) -> DataFrame:
        """Read one partition without listing or opening the files of other partitions."""
        version = self.current()
        return self.read(
            version, [part for part in version.parts if part.partition == partition]
        )

    def unused_folders(self) -> list[str]:
        """List directories left by failed or superseded writes. Older versions and clones may still reference them."""
        data_folder = Folder(self.spark, f"{self.location}/data")
        used = {
            part.location.removeprefix(f"{data_folder.location}/").partition("/")[0]
            for part in self.current().parts
        }
        return [
            f"{data_folder.location}/{name}"
            for name in data_folder.names()
            if name not in used
        ]

    def create_from(self, source_version: Version) -> Version:
        """Create the table from existing files without copying them. Those files must not change afterwards."""
        base = dataclasses.replace(
            self._unwritten(source_version.schema), retired=source_version.retired
        )
        return self._commit(base, source_version.parts)

    def create_if_missing(self, schema: StructType) -> Version:
        """Create an empty table if none exists, so that it can be read before any rows are written."""
        return self.latest() or self.create_from(Version(0, schema))

    def bookmark(self, write_id: WriteId) -> Version:
        """Return a snapshot of the table as of the first call with ``write_id``."""
        base = self.current()
        return self.find(write_id) or self._commit(base, base.parts, write_id=write_id)

    def append(
        self,
        rows: DataFrame,
        write_id: WriteId | None = None,
        observation: Observation | None = None,
        **metadata: Any,
    ) -> Version:
        """Append ``rows``, resolving columns by position.

        The new version records ``metadata`` and the metrics of ``observation``, which the caller attached to ``rows``.
        """
        if committed := self.find(write_id):
            return committed
        base = self.latest() or self._unwritten(rows.schema)
        added_parts, row_count = self._write(bind_by_position(rows, base.schema))
        metadata = {
            "rows_affected": row_count,
            **metadata,
            **(observation.get if observation else {}),
        }
        return self._commit(base, base.parts, added_parts, metadata, write_id)

    def replace(
        self,
        rows: DataFrame,
        write_id: WriteId | None = None,
        partition_by: str | None = None,
        verify: Callable[[DataFrame], None] | None = None,
        **metadata: Any,
    ) -> Version:
        """Overwrite the table with ``rows``, which may be derived from the table itself.

        ``partition_by`` is an extra column of ``rows`` used only to name partition directories. ``verify`` receives
        the new rows as read back from storage, and can abort the commit by raising.
        """
        if committed := self.find(write_id):
            return committed
        base = self._base_for(rows, partition_by)
        added_parts, row_count = self._write(rows, partition_by)
        if verify:
            verify(self.read(base, added_parts))
        return self._commit(
            base, (), added_parts, {"rows_affected": row_count, **metadata}, write_id
        )

    def replace_partitions(
        self, rows: DataFrame, partition_by: str, also_drop: Collection[str] = ()
    ) -> Version:
        """Overwrite the partitions present in ``rows`` or listed in ``also_drop``, leaving the others unchanged."""
        base = self._base_for(rows, partition_by)
        added_parts, row_count = self._write(rows, partition_by)
        replaced_partitions = {*also_drop, *(part.partition for part in added_parts)}
        retained_parts = [
            part for part in base.parts if part.partition not in replaced_partitions
        ]
        return self._commit(
            base, retained_parts, added_parts, {"rows_affected": row_count}
        )

    def rewrite(
        self,
        affected: Transformation,
        change: Transformation,
        write_id: WriteId | None = None,
        **metadata: Any,
    ) -> Version:
        """Rewrite only the files with a row selected by ``affected``, applying ``change`` to all their rows."""
        if committed := self.find(write_id):
            return committed
        base = self.current()
        with_files_df = self.read_with_files(base)
        affected_files = FileSet.of(
            affected(with_files_df), self._new_location("_file_lists")
        )
        updated_df = change(
            affected_files.filter(with_files_df, inside=True).select(*base.schema.names)
        )
        added_parts, row_count = self._write(bind_by_position(updated_df, base.schema))
        base = self._retiring(affected_files, base) if any(affected_files) else base
        return self._commit(
            base,
            base.parts,
            added_parts,
            {"rows_affected": row_count, **metadata},
            write_id,
        )

    def update(
        self, change: Transformation, write_id: WriteId | None = None
    ) -> Version:
        """Apply an operator from ``operators.updates`` and commit the result, counting rows flagged as affected."""
        if committed := self.find(write_id):
            return committed
        base, observation = self.current(), Observation()
        updated_df = change(self.read(base)).observe(
            observation, F.count_if(AFFECTED).alias("rows_affected")
        )
        added_parts, _ = self._write(
            bind_by_position(updated_df.drop(AFFECTED), base.schema)
        )
        return self._commit(base, (), added_parts, observation.get, write_id)

    def _scan(
        self, version: Version, parts: Sequence[Part], with_files: bool = False
    ) -> DataFrame:
        reader = self.spark.read.schema(version.schema)
        scans = [reader.parquet(part.location) for part in parts if part.adopted]
        managed_paths = [part.location for part in parts if not part.adopted]
        if managed_paths or not scans:
            scans.append(reader.parquet(*managed_paths))
        file_columns = (
            ["_metadata.file_path", "_metadata.file_size"]
            if with_files or version.retired
            else []
        )
        # Restore the column order: Spark puts the partition columns of an adopted directory last.
        columns = [*version.schema.names, *file_columns]
        df = union_all(
            scan if scan.columns == columns else scan.select(*columns) for scan in scans
        )
        if not version.retired:
            return df
        df = version.retired.filter(df, inside=False)
        return df if with_files else df.select(*version.schema.names)

    def _retiring(self, files: FileSet, base: Version) -> Version:
        """Return ``base`` with ``files`` retired. Writes with no live files are dropped to limit metadata growth."""
        write_dirs = {
            part: re.match(_WRITE_FOLDER_PATTERN, part.location)[1]
            for part in base.parts
            if not part.adopted
        }
        if not write_dirs and not base.retired:
            return dataclasses.replace(base, retired=files)
        retired = union_all(
            file_set.paths(self.spark) for file_set in (files, base.retired) if file_set
        )
        write_dir_col = F.regexp_extract("file_path", _WRITE_FOLDER_PATTERN, 1)
        live_files = list_files(
            self.spark, [part.location for part in write_dirs]
        ).join(retired, "file_path", "anti")
        obsolete_dirs = {*write_dirs.values()} - {
            name for (name,) in live_files.select(write_dir_col).distinct().collect()
        }
        retired = FileSet.of(
            retired.where(~write_dir_col.isin(*obsolete_dirs)),
            self._new_location("_file_lists"),
        )
        parts = tuple(
            part for part in base.parts if write_dirs.get(part) not in obsolete_dirs
        )
        return dataclasses.replace(
            base, parts=parts, retired=retired if any(retired) else None
        )

    def _new_location(self, subdir: str) -> str:
        return f"{self.location}/{subdir}/{uuid.uuid4().hex}"

    def _unwritten(self, schema: StructType) -> Version:
        """Return the empty initial version. Existing plain Parquet is rejected, as the table would hide its rows."""
        if self.latest() or set(self._folder.names()) - {"data"}:
            raise FileExistsError(
                f"cannot create a table at {self.location}: something is already there"
            )
        return Version(0, schema)

    def _base_for(self, rows: DataFrame, partition_by: str | None) -> Version:
        data_df = rows.drop(partition_by) if partition_by else rows
        base = self.latest() or self._unwritten(data_df.schema)
        require_same_columns(data_df.schema, base.schema)
        return base

    def _write(
        self, rows: DataFrame, partition_by: str | None = None
    ) -> tuple[list[Part], int]:
        folder = Folder(self.spark, self._new_location("data"))
        observation = Observation()
        with override_settings(
            rows.sparkSession, _CONCURRENT_WRITER_SETTINGS if partition_by else {}
        ):
            rows.observe(observation, F.count("*").alias("rows")).write.parquet(
                folder.location, partitionBy=partition_by
            )
        row_count = observation.get["rows"]
        if partition_by:
            parts = [
                Part(f"{folder.location}/{name}", unquote(name.partition("=")[2]))
                for name in folder.names()
            ]
        else:
            parts = [Part(folder.location)] if row_count else []
        return parts, row_count

    def _commit(
        self,
        base: Version,
        retained_parts: Sequence[Part],
        added_parts: Sequence[Part] = (),
        metadata: Mapping[str, Any] | None = None,
        write_id: WriteId | None = None,
    ) -> Version:
        number = base.number + 1
        writers = dict(base.writers)
        if write_id:
            writers[write_id.writer] = [write_id.sequence, number]
        retired = base.retired if retained_parts else None
        version = Version(
            number,
            base.schema,
            (*retained_parts, *added_parts),
            tuple(added_parts),
            retired,
            metadata or {},
            writers,
        )
        self._versions.create_text(_file_name(number), version.to_json())
        self._last_seen = version
        log.info(
            "%s: version %d, %d rows affected",
            self.location,
            number,
            version.rows_affected,
        )
        return version


def _file_name(version_number: int) -> str:
    return f"{version_number:012d}.json"
