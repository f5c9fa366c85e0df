"""Shared helpers: raw UTF-8 texts from Arrow columns, label folds and stored intermediate tables."""

from __future__ import annotations

from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loam import session
from loam.session import job_dir

#: The ASCII white space that separates words and surrounds lines.
SPACE = b" \t\n\x0b\x0c\r"


def raw(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null is the empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its decimal id, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, for use by several later steps."""
    path = f"{job_dir(df.sparkSession, 'llm')}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Like ``stored``, in buckets of ``key``, so that joins on ``key`` leave these rows in place."""
    return session.stored_by(df, f"{job_dir(df.sparkSession, 'llm')}/{name}", key)


class RecentCache:
    """Values by key for about ``size`` keys, kept in two halves so that keys in use survive when it fills up."""

    def __init__(self, size: int) -> None:
        self._half = size // 2
        self.known: dict = {}
        self._older: dict = {}

    def make_room(self) -> None:
        """Let go of what was not used lately, if half of the room is taken."""
        if len(self.known) > self._half:
            self.known, self._older = {}, self.known

    def missing(self, keys: Iterable[Hashable]) -> set:
        """The keys without a value; afterwards ``known`` holds all others."""
        wanted, older = set(keys).difference(self.known), self._older
        found = {k for k in wanted if k in older}
        self.known.update((k, older[k]) for k in found)
        return wanted - found
