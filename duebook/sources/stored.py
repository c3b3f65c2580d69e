"""Versioned Parquet tables whose updates can be safely retried after a failure at any point.

Each write goes to a new numbered directory and is committed by its ``_SUCCESS`` marker.
Readers never see a partial write, even on object stores, and no data is ever overwritten.
Tagged writes are idempotent: a write is skipped if its tag has already been committed.
Updates are merge-on-read: only changed rows are stored, until enough merges accumulate to
justify a full rewrite. Append-only tables can instead use tiered compaction into progressively
larger sorted directories. Concurrent writers to one table are not supported.
"""

import re
import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager
from itertools import pairwise, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, StructField, StructType

from duebook.operators.changes import DELETED, apply_changes, get_latest_per_key
from duebook.sources.schemas import Table
from duebook.sources.workspace import StagedRows, escape_glob, find_paths, written_apart

FULL, APPEND, MERGE = "full", "append", "merge"
MERGES_PER_REWRITE = 16

# This many versions of a tier are compacted into one of the next, rewriting each row once per tier.
FOLDERS_PER_FOLD = 8
COMPACTION_TIERS = (APPEND, *(f"fold{level}" for level in range(1, 12)))


class Version(NamedTuple):
    """A committed write. Its directory name is its fields joined by dashes."""

    number: str
    kind: str
    tag: str
    attempt: str


class StoredTable:
    """A versioned Parquet table stored at ``<parent>/<table.name>``."""

    def __init__(self, spark: SparkSession, parent: str, table: Table):
        self._spark = spark
        self._table = table
        self.folder = f"{parent}/{table.name}"

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._versions())

    def tags(self) -> list[str]:
        """Return the tags of all committed writes, oldest first."""
        return [version.tag for version in self._versions() if version.tag]

    def read(self) -> DataFrame:
        """Return the current snapshot. Later writes do not affect the returned DataFrame."""
        live_versions = self._live_versions()
        base_versions = list(
            takewhile(lambda version: version.kind != MERGE, live_versions)
        )
        base_df = self._scan(base_versions).drop(DELETED)
        delta_versions = live_versions[len(base_versions) :]
        if not delta_versions:
            return base_df
        changes_df = self._scan(delta_versions)
        if len(delta_versions) > 1:
            changes_df = get_latest_per_key(
                changes_df, self._table.key, "_metadata.file_path"
            )
        return apply_changes(
            base_df, changes_df.fillna(False, DELETED), self._table.key
        )

    def written(self, *tags: str) -> DataFrame:
        """Return the rows written with any of the given tags."""
        return self._scan(
            [version for version in self._versions() if version.tag in tags]
        ).drop(DELETED)

    def staged_apart(
        self, df: DataFrame, flag: str
    ) -> AbstractContextManager[list[StagedRows]]:
        """Stage ``df`` partitioned by the boolean column ``flag``, for ``append`` or ``replace``.

        Either partition can be committed to this table or a sibling with a subset of its columns.
        """
        typed_df = self._typed(df.select(*self._table.columns, flag))
        return written_apart(typed_df, flag, self.folder)

    def replace(self, data: DataFrame | StagedRows, tag: str = "") -> None:
        """Replace the table's contents with ``data``."""
        self._write(self._declared(data), FULL, tag)

    def append(self, data: DataFrame | StagedRows, tag: str = "") -> None:
        """Append ``data``, whose keys must not already exist in the table."""
        self._write(self._declared(data), APPEND, tag)

    def append_and_fold(
        self, df: DataFrame, tag: str, sort_cols: Sequence[str]
    ) -> None:
        """Append ``df`` and compact any full tiers, sorting their rows to enable data skipping."""
        self.append(df, tag)
        for tier, next_tier in pairwise(COMPACTION_TIERS):
            tier_versions = _get_trailing_versions(self._live_versions(), tier)
            if len(tier_versions) < FOLDERS_PER_FOLD:
                return
            compacted_df = (
                self._scan(tier_versions).drop(DELETED).repartitionByRange(*sort_cols)
            )
            self._write(compacted_df.sortWithinPartitions(*sort_cols), next_tier, "")

    def upsert(self, df: DataFrame, tag: str = "") -> None:
        """Insert the rows of ``df``, replacing any existing rows with the same keys."""
        self.merge(df.withColumn(DELETED, lit(False)), tag)

    def merge(self, changes: DataFrame, tag: str = "") -> None:
        """Apply a change set with at most one change per key."""
        live_versions = self._live_versions()
        if not live_versions:
            self.replace(changes.filter(~col(DELETED)), tag)
        elif (
            sum(version.kind == MERGE for version in live_versions)
            >= MERGES_PER_REWRITE
        ):
            self.replace(self.read())
            self.merge(changes, tag)
        else:
            self._write(changes.select(*self._table.columns, DELETED), MERGE, tag)

    def superseded_files(self) -> list[str]:
        """Return globs for data files that new readers no longer need, for retention cleanup."""
        superseded = sorted(set(self._versions()) - set(self._live_versions()))
        return [f"{escape_glob(self._path(version))}/part-*" for version in superseded]

    def _versions(self) -> list[Version]:
        markers = find_paths(self._spark, self.folder, "*-*-*-*/_SUCCESS")
        return [Version(*marker.split("/")[0].split("-")) for marker in markers]

    def _live_versions(self) -> list[Version]:
        live_versions: list[Version] = []
        for version in self._versions():
            if version.kind == FULL:
                live_versions = []
            elif version.kind in COMPACTION_TIERS[1:]:
                compacted = _get_trailing_versions(
                    live_versions,
                    COMPACTION_TIERS[COMPACTION_TIERS.index(version.kind) - 1],
                )
                del live_versions[-len(compacted) :]
            live_versions.append(version)
        return live_versions

    def _path(self, version: Version) -> str:
        return f"{self.folder}/{'-'.join(version)}"

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        schema = StructType([*self._table.schema, StructField(DELETED, BooleanType())])
        if not versions:
            return self._spark.createDataFrame([], schema).limit(0)
        paths = [escape_glob(self._path(version)) for version in versions]
        return self._spark.read.schema(schema).parquet(*paths)

    def _declared(self, data: DataFrame | StagedRows) -> DataFrame | StagedRows:
        return (
            data if isinstance(data, StagedRows) else data.select(*self._table.columns)
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        column_types = self._table.columns.items()
        return df.withColumns(
            {name: col(name).cast(dtype) for name, dtype in column_types}
        )

    def _write(self, data: DataFrame | StagedRows, kind: str, tag: str) -> None:
        if not re.fullmatch(r"\w*", tag):
            raise ValueError(
                f"a tag may hold only letters, digits and underscores: {tag!r}"
            )
        versions = self._versions()
        if tag and any(version.tag == tag for version in versions):
            return
        next_number = int(versions[-1].number) + 1 if versions else 1
        version = Version(f"{next_number:010d}", kind, tag, uuid.uuid4().hex[:12])
        if isinstance(data, StagedRows):
            data.publish(self._path(version))
            return
        (
            self._typed(data)
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(self._path(version))
        )


def _get_trailing_versions(versions: Sequence[Version], kind: str) -> list[Version]:
    return list(takewhile(lambda version: version.kind == kind, reversed(versions)))
