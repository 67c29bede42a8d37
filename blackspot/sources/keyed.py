"""Upserts by key on plain Parquet.

Rows are hash-partitioned into buckets by key, and the bucket count grows with the table. Each batch appends a *run* of
only its changed rows to every affected bucket. A lookup scans only the buckets for its keys and takes the latest row
per key. When a bucket has too many runs, the small ones are compacted, so a large run is rewritten only after a similar
volume of changes has accumulated. Each batch is committed by a manifest, so a crash cannot corrupt earlier batches.

A writer deletes the directories it created one batch after their last run is compacted. Directories orphaned by an
earlier process are left to the storage retention policy: any not referenced by the latest manifest can be deleted.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, octet_length, pmod, struct, xxhash64

from blackspot.operators.joins import null_safe_join
from blackspot.sources import files
from blackspot.sources.manifests import commit_manifest, read_latest_manifest
from blackspot.workspace import prepare_join_lookup, materialize, scratch_space

_METADATA_COLUMNS = ("_removed", "_batch_no")


class _Run(NamedTuple):
    folder: str
    bucket: int
    n_bytes: int


class _Snapshot(NamedTuple):
    """The latest batch's number and directory, and each bucket's runs ordered from oldest to newest."""

    batch_no: int | None
    folder: str | None
    buckets: list[list[_Run]]

    @property
    def runs(self) -> list[_Run]:
        return [run for runs in self.buckets for run in runs]


@dataclass(frozen=True)
class KeyedTable:
    """A table with ``keys`` as its primary key. Lookups must provide the ``lookup_keys``, which default to ``keys``."""

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    lookup_keys: Sequence[str] = ()
    max_runs: int = 12
    bucket_bytes: int = 64 * 2**20
    _own_folders: list[files.OwnedPath] = field(default_factory=list, init=False)
    _own_manifests: list[files.OwnedPath] = field(default_factory=list, init=False)

    def last_batch(self) -> int | None:
        """Return the number of the latest committed batch, if any."""
        return self._contents().batch_no

    def has(self, batch_no: int) -> bool:
        last_batch_no = self.last_batch()
        return last_batch_no is not None and last_batch_no >= batch_no

    def read(self) -> DataFrame:
        return self._live(*self._stored(self._contents().buckets))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return rows matching ``keys_df`` (null-safe). The join needs no shuffle if ``keys_df`` can be broadcast."""
        buckets = self._contents().buckets
        if not any(buckets):
            return self.read()
        keys_df = prepare_join_lookup(
            keys_df, 96 + 2 * octet_length(struct("*").cast("string"))
        )
        if len(buckets) > 1:
            buckets = [
                buckets[bucket_id]
                for (bucket_id,) in keys_df.select(self._bucket(len(buckets)))
                .distinct()
                .collect()
            ]
        return self._live(
            *(
                null_safe_join(df, keys_df, keys_df.columns, "semi")
                for df in self._stored(buckets)
            )
        )

    def last_written(self) -> DataFrame:
        """Return the rows inserted or updated by the latest batch."""
        snapshot = self._contents()
        df = self._scan(run for run in snapshot.runs if run.folder == snapshot.folder)
        return self._live(df.filter(col("_batch_no") == snapshot.batch_no))

    def upsert(self, batch_no: int, df: DataFrame) -> None:
        """Upsert a batch with at most one row per key; a true ``_removed`` deletes the key. Replays are ignored."""
        snapshot = self._contents()
        if snapshot.batch_no is not None and snapshot.batch_no >= batch_no:
            return
        if "_removed" not in df.columns:
            df = df.withColumn("_removed", lit(False))
        df = df.withColumn("_batch_no", lit(batch_no).cast("bigint"))

        n_bytes = sum(run.n_bytes for run in snapshot.runs)
        if n_bytes > 2 * self.bucket_bytes * len(snapshot.buckets):
            buckets, runs_to_compact = [
                [] for _ in range(2 * n_bytes // self.bucket_bytes)
            ], snapshot.buckets
        else:
            buckets = [runs[: self._n_unmerged(runs)] for runs in snapshot.buckets]
            runs_to_compact = [
                runs[len(retained_runs) :]
                for runs, retained_runs in zip(snapshot.buckets, buckets)
            ]
        batch_dir = files.create_unique_subfolder(self.spark, self.path)
        self._own_folders.append(batch_dir)
        with scratch_space(self.spark):
            if any(runs_to_compact):
                df = self._newest(*self._stored(runs_to_compact), materialize(df))
            self._write(df, buckets, batch_dir.path)

        for bucket_id, size in self._bucket_sizes(batch_dir.path).items():
            buckets[bucket_id].append(_Run(batch_dir.name, bucket_id, size))
        manifest = commit_manifest(
            self.spark,
            self.path,
            batch_no,
            {"folder": batch_dir.name, "buckets": buckets},
        )
        self._own_manifests.append(manifest)
        self._expire({batch_dir.name, *(run.folder for run in snapshot.runs)})

    def _contents(self) -> _Snapshot:
        batch_no, manifest = read_latest_manifest(self.spark, self.path) or (
            None,
            {"folder": None, "buckets": [[]]},
        )
        return _Snapshot(
            batch_no,
            manifest["folder"],
            [[_Run(*run) for run in runs] for runs in manifest["buckets"]],
        )

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(*(self.lookup_keys or self.keys)), lit(n_buckets))

    def _n_unmerged(self, runs: list[_Run]) -> int:
        """Count the oldest runs that skip compaction: all if below ``max_runs``, else those larger than all newer runs combined."""
        if len(runs) < self.max_runs:
            return len(runs)
        compactable_indices = (
            i
            for i, run in enumerate(runs)
            if run.n_bytes <= sum(newer.n_bytes for newer in runs[i + 1 :])
        )
        return next(compactable_indices, len(runs) - 1)

    def _write(
        self, df: DataFrame, older_runs: list[list[_Run]], batch_dir: str
    ) -> None:
        # Keep a tombstone only while an older run may still contain its key.
        nonempty_buckets = [
            bucket_id for bucket_id, runs in enumerate(older_runs) if runs
        ]
        bucketed_df = df.withColumn("_bucket", self._bucket(len(older_runs)))
        bucketed_df = bucketed_df.filter(
            ~col("_removed") | col("_bucket").isin(nonempty_buckets)
        )
        clustered_df = (
            bucketed_df.hint("rebalance", "_bucket")
            if len(older_runs) > 1
            else bucketed_df
        )
        clustered_df.write.mode("append").partitionBy("_bucket").parquet(batch_dir)

    def _bucket_sizes(self, batch_dir: str) -> dict[int, int]:
        sizes = {}
        for path, size in files.sizes(
            self.spark, f"{batch_dir}/_bucket=*/part-*"
        ).items():
            bucket_id = int(path.split("/")[-2].removeprefix("_bucket="))
            sizes[bucket_id] = sizes.get(bucket_id, 0) + size
        return sizes

    def _expire(self, referenced_dirs: set[str]) -> None:
        for batch_dir in [
            batch_dir
            for batch_dir in self._own_folders
            if batch_dir.name not in referenced_dirs
        ]:
            batch_dir.remove()
            self._own_folders.remove(batch_dir)
        while len(self._own_manifests) > 2:
            self._own_manifests.pop(0).remove()

    def _scan(self, runs: Iterable[_Run]) -> DataFrame:
        paths = [f"{self.path}/{run.folder}/_bucket={run.bucket}" for run in runs]
        return self.spark.read.schema(
            f"{self.schema}, _removed boolean, _batch_no bigint"
        ).parquet(*paths)

    def _stored(self, buckets: list[list[_Run]]) -> list[DataFrame]:
        """Return a scan of the base runs (the oldest in each bucket), followed by a scan of the delta runs, if any."""
        base_runs = [run for runs in buckets for run in runs[:1]]
        delta_runs = [run for runs in buckets for run in runs[1:]]
        return (
            [self._scan(base_runs), self._scan(delta_runs)]
            if delta_runs
            else [self._scan(base_runs)]
        )

    def _newest(self, base_df: DataFrame, *delta_dfs: DataFrame) -> DataFrame:
        """Return the latest row for each key. The base rows aren't shuffled as long as the deltas are small."""
        if not delta_dfs:
            return base_df
        changes_df = reduce(DataFrame.unionByName, delta_dfs)
        latest_df = changes_df.groupBy(*self.keys).agg(
            max_by(struct(*changes_df.columns), "_batch_no").alias("row")
        )
        return null_safe_join(
            base_df, changes_df.select(*self.keys), self.keys, "anti"
        ).unionByName(latest_df.select("row.*"))

    def _live(self, *run_dfs: DataFrame) -> DataFrame:
        return self._newest(*run_dfs).filter("NOT _removed").drop(*_METADATA_COLUMNS)
