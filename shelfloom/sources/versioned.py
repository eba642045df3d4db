"""A keyed, merge-on-read Parquet table stored as immutable version directories.

A version under ``snapshots`` contains the full table. One under ``changes`` contains rows that
replace all earlier rows with the same key, so an upsert writes only what changed. A version is
committed once Spark writes its success marker: readers never see a partial version, and an
interrupted write can simply be retried. Concurrent writers are not supported.

Accumulated changes are compacted into one directory under ``digests``. A new snapshot is written
only once the changes and digests since the last snapshot are at least as large as that snapshot.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    floor,
    lit,
    pmod,
    regexp_extract,
    row_number,
    xxhash64,
)
from pyspark.sql.types import BooleanType, StructField, StructType

from shelfloom.skew import HotKeys
from shelfloom.sources import files
from shelfloom.sources.datasets import SUCCESS_MARKER, write_dataset

# Optional tombstone column in an upsert: a true value deletes the row's key.
DELETED = "_deleted"

_SNAPSHOTS = "snapshots"
_CHANGES = "changes"
_DIGESTS = "digests"

# Files in a clustered table are sorted by this hash bucket of the first key column. A key lookup
# filters on at most _MAX_RANGES bucket ranges.
_CLUSTER_BUCKET = "_place"
_N_CLUSTER_BUCKETS = 2**30
_MAX_RANGES = 256


class VersionedTable:
    """A versioned table at ``path``, compacted whenever ``max_pending`` upserts accumulate.

    A ``clustered`` table is sorted on every write, which enables data skipping in ``read_touched``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_pending: int = 32,
        clustered: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.max_pending = max_pending
        self.clustered = clustered
        self._schema: StructType | None = None
        self._hot_keys: dict[int, HotKeys] = {}

    @property
    def version(self) -> int | None:
        """The latest committed version, or None if the table does not exist yet."""
        return max(self._complete(_SNAPSHOTS) + self._complete(_CHANGES), default=None)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df`` as ``version``, which defaults to the next version.

        Duplicate keys are allowed only in the initial write to an unclustered table.
        """
        if DELETED not in df.columns:
            df = df.withColumn(DELETED, lit(False))
        latest = self.version
        if latest is None:
            self._schema = self._write(
                _drop_deleted(df), _SNAPSHOTS, version or 0
            ).schema
            return
        version = latest + 1 if version is None else version
        if version <= latest:
            raise ValueError(f"{self.path} is already at version {latest}")
        base, pending = self._pending(latest)
        if set(df.drop(DELETED).dtypes) != set(
            self._snapshot(base).drop(_CLUSTER_BUCKET).dtypes
        ):
            raise ValueError(
                f"the columns of {self.path} are {self._schema.simpleString()}"
            )
        self._write(df, _CHANGES, version)
        if len(pending) + 1 >= self.max_pending:
            self._compact(version)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest version."""
        return self._read(version, lambda df: df)

    def read_touched(self, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read a superset of the rows whose leading ``keys`` occur in ``keys_df``.

        ``keys_df`` should be small, because its key hashes are broadcast.
        """
        key_hashes = broadcast(keys_df.select(xxhash64(*keys).alias("_touched")))
        in_range = self._around(keys_df) if self.clustered else lit(True)
        is_match = xxhash64(*keys) == col("_touched")
        return self._read(
            None, lambda df: df.filter(in_range).join(key_hashes, is_match, "semi")
        )

    def changes(self, after: int, until: int) -> DataFrame:
        """Return the rows added (``sign`` 1) and removed (``sign`` -1) between two versions."""
        base, _ = self._pending(after)
        net_changes = self._net(self._log(base, self._folders(_CHANGES, after, until)))
        added = _drop_deleted(net_changes).withColumn("sign", lit(1))
        removed = self._repeated_keys(base).look_up(
            self.read(after), net_changes, "left_semi"
        )
        return added.unionByName(removed.withColumn("sign", lit(-1)))

    def superseded(self, version: int) -> list[str]:
        """List directories that can be deleted without affecting reads of ``version`` or later."""
        base, pending = self._pending(version)
        candidates = self._folders(_SNAPSHOTS, -1, base - 1)
        candidates += self._folders(_CHANGES, -1, version) + self._folders(
            _DIGESTS, -1, version
        )
        return [path for path in candidates if path not in pending]

    def _read(
        self, version: int | None, prune: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        base, pending = self._pending(version)
        snapshot = prune(self._snapshot(base)).drop(_CLUSTER_BUCKET)
        if not pending:
            return snapshot
        net_changes = self._net(prune(self._log(base, pending)))
        unchanged = self._repeated_keys(base).look_up(
            snapshot, net_changes, "left_anti"
        )
        return unchanged.select(*snapshot.columns).unionByName(
            _drop_deleted(net_changes)
        )

    def _write(self, df: DataFrame, kind: str, version: int) -> DataFrame:
        if self.clustered:
            df = df.withColumn(_CLUSTER_BUCKET, self._place())
            # Range partitioning scans its input twice, which is cheap only for materialized data.
            if kind != _CHANGES and self.version is not None:
                df = df.repartitionByRange(_CLUSTER_BUCKET, *self.keys)
            df = df.sortWithinPartitions(_CLUSTER_BUCKET)
        return write_dataset(df, self._folder(kind, version))

    def _compact(self, version: int) -> None:
        base, pending = self._pending(version)
        log_paths = self._folders(_CHANGES, base, version) + self._folders(
            _DIGESTS, base, version
        )
        log_bytes = sum(files.size(self.spark, path) for path in log_paths)
        if log_bytes >= files.size(self.spark, self._folder(_SNAPSHOTS, base)):
            self._write(self.read(version), _SNAPSHOTS, version)
        else:
            self._write(self._net(self._log(base, pending)), _DIGESTS, version)

    def _place(self) -> Column:
        return pmod(xxhash64(self.keys[0]), lit(_N_CLUSTER_BUCKETS))

    def _around(self, df: DataFrame) -> Column:
        """Build a bucket range filter covering ``df``, so Parquet can skip row groups and pages."""
        bucket = self._place()
        bucket_groups = df.groupBy(floor(bucket * _MAX_RANGES / _N_CLUSTER_BUCKETS))
        ranges = bucket_groups.agg(F.min(bucket), F.max(bucket)).collect()
        conditions = [
            f"({_CLUSTER_BUCKET} >= {low}L AND {_CLUSTER_BUCKET} <= {high}L)"
            for _, low, high in ranges
        ]
        return expr(_build_balanced_or(conditions))

    def _snapshot(self, version: int) -> DataFrame:
        path = self._folder(_SNAPSHOTS, version)
        self._schema = self._schema or self.spark.read.parquet(path).schema
        return self.spark.read.schema(self._schema).parquet(path)

    def _repeated_keys(self, version: int) -> HotKeys:
        if self.clustered:
            return HotKeys(tuple(self.keys))
        if version not in self._hot_keys:
            self._hot_keys[version] = HotKeys.of(self._snapshot(version), *self.keys)
        return self._hot_keys[version]

    def _log(self, base: int, paths: Sequence[str]) -> DataFrame:
        """Read change or digest directories, adding ``_version`` if there is more than one."""
        schema = StructType(
            [*self._snapshot(base).schema, StructField(DELETED, BooleanType())]
        )
        log = self.spark.read.schema(schema).parquet(*paths)
        if len(paths) < 2:
            return log
        version = regexp_extract("_metadata.file_path", r"(\d+)/[^/]*$", 1).cast(
            "bigint"
        )
        return log.withColumn("_version", version)

    def _net(self, log: DataFrame) -> DataFrame:
        """Return the latest row or tombstone for each key in a change log read by ``_log``."""
        if "_version" not in log.columns:
            return log.drop(_CLUSTER_BUCKET)
        rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("_version"))
        )
        return (
            log.withColumn("_age", rank)
            .filter("_age = 1")
            .drop("_version", "_age", _CLUSTER_BUCKET)
        )

    def _pending(self, version: int | None) -> tuple[int, list[str]]:
        """Return the base snapshot version and the log paths to apply to reach ``version``."""
        max_version = float("inf") if version is None else version
        base = max(
            (n for n in self._complete(_SNAPSHOTS) if n <= max_version), default=None
        )
        if base is None:
            raise FileNotFoundError(f"no complete version of a table at {self.path}")
        latest_digest = [
            n for n in self._complete(_DIGESTS) if base < n <= max_version
        ][-1:]
        change_paths = self._folders(_CHANGES, max([base, *latest_digest]), max_version)
        return base, [self._folder(_DIGESTS, n) for n in latest_digest] + change_paths

    def _folders(self, kind: str, after: int, until: float) -> list[str]:
        return [
            self._folder(kind, n) for n in self._complete(kind) if after < n <= until
        ]

    def _folder(self, kind: str, version: int | str) -> str:
        return f"{self.path}/{kind}/version={version}"

    def _complete(self, kind: str) -> list[int]:
        markers = files.glob(self.spark, f"{self._folder(kind, '*')}/{SUCCESS_MARKER}")
        return sorted(
            int(marker.split("/")[-2].removeprefix("version=")) for marker in markers
        )


def _build_balanced_or(conditions: Sequence[str]) -> str:
    """Build a balanced SQL OR tree; chaining hundreds of terms overflows the planner's stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else "false"
    middle = len(conditions) // 2
    return f"({_build_balanced_or(conditions[:middle])} OR {_build_balanced_or(conditions[middle:])})"


def _drop_deleted(df: DataFrame) -> DataFrame:
    return df.filter(~col(DELETED)).drop(DELETED)
