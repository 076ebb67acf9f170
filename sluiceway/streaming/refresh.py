"""Recompute a result from several datasets, but only once all of them have been updated."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import groupby
from math import inf
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from sluiceway.operators.transforms import drop_incomplete
from sluiceway.plans.sales.joining import JOINED_COLUMNS, join_purchases
from sluiceway.sources.filesystem import FileSystem
from sluiceway.sources.update_log import UpdateLog
from sluiceway.sources.versions import VersionedDataset
from sluiceway.sources.warehouse import (
    CUSTOMER_COLUMNS,
    PURCHASE_COLUMNS,
    align_batches,
    read_tables,
)
from sluiceway.streaming.queries import wait_until_caught_up, start_query
from sluiceway.workspace import new_folder, run_concurrently


class AllInputsRefresh:
    """Consumes an update log and publishes ``compute(versions)`` whenever every input has a newer version.

    Update events are processed in timestamp order, so refreshes do not depend on micro-batch boundaries.
    Pending updates are persisted after each micro-batch and survive a restart. Each output records its
    input versions, so a replayed event does not trigger another refresh.
    """

    def __init__(
        self,
        inputs: Sequence[str],
        compute: Callable[[Mapping[str, int]], DataFrame],
        output: VersionedDataset,
    ) -> None:
        self._inputs = list(inputs)
        self._compute = compute
        self._output = output

    def start(
        self, updates: UpdateLog, root: str, poll_seconds: float | None = None
    ) -> StreamingQuery:
        """Start or resume consuming the update log."""
        updates_df = updates.stream().filter(
            col("dataset").isin(self._inputs) & col("version").isNotNull()
        )
        writer = updates_df.writeStream.foreachBatch(
            lambda df, batch_id: self._go_through(df, batch_id, root)
        )
        return start_query(writer, root, poll_seconds)

    def versions_used(self) -> dict[str, int]:
        """Return the input versions used by the latest output, or an empty dict before the first refresh."""
        latest_version = self._output.latest()
        return (
            {}
            if latest_version is None
            else self._output.details(latest_version)["inputs"]
        )

    def _go_through(self, updates_df: DataFrame, batch_id: int, root: str) -> None:
        fs = FileSystem(self._output.spark, root)
        prev_state_path, state_path = (
            f"{root}/pending/{batch}.json" for batch in (batch_id - 1, batch_id)
        )
        if fs.exists(state_path):
            return
        latest, used = (
            fs.read_json(prev_state_path) if batch_id else {}
        ), self.versions_used()
        events = updates_df.selectExpr(
            "unix_micros(updated_at)", "dataset", "version"
        ).collect()
        for _, simultaneous_events in groupby(sorted(events), itemgetter(0)):
            latest |= {
                name: max(version, latest.get(name, version))
                for _, name, version in simultaneous_events
            }
            if all(
                latest.get(name, -inf) > used.get(name, -inf) for name in self._inputs
            ):
                used = {name: latest[name] for name in self._inputs}
                self._output.publish(self._compute(used), inputs=used)
        fs.create_json(
            state_path,
            {
                name: version
                for name, version in latest.items()
                if version > used.get(name, -inf)
            },
        )


class LiveJoin:
    """Publishes clean customers and purchases, and refreshes their join once both have been updated.

    Each batch appends one version to an input. The snapshot at a version is the union of all versions through it.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.customers = VersionedDataset(spark, f"{root}/customers", CUSTOMER_COLUMNS)
        self.purchases = VersionedDataset(spark, f"{root}/purchases", PURCHASE_COLUMNS)
        self.joined = VersionedDataset(
            spark, f"{root}/joined", f"refresh_round INT, {JOINED_COLUMNS}"
        )
        self.refresh = AllInputsRefresh(
            [self.customers.root, self.purchases.root], self._join, self.joined
        )
        self._updates = UpdateLog(spark, f"{root}/updates")
        self._root = root

    def publish(
        self, batch_no: int, batch_dfs: Mapping[VersionedDataset, DataFrame]
    ) -> None:
        """Write a batch's clean rows to the inputs that do not have them yet, then log the new versions."""
        writes = [
            partial(dataset.publish, drop_incomplete(df), batch_no)
            for dataset, df in batch_dfs.items()
            if not dataset.is_complete(batch_no)
        ]
        run_concurrently(self.joined.spark, writes)
        self._updates.announce_together(
            {dataset.root: batch_no for dataset in batch_dfs}
        )

    def start(self, poll_seconds: float | None = None) -> StreamingQuery:
        """Start or resume the consumer."""
        return self.refresh.start(self._updates, self._root, poll_seconds)

    def _join(self, versions: Mapping[str, int]) -> DataFrame:
        customers, purchases = (
            dataset.read_versions(
                [
                    version
                    for version in dataset.versions()
                    if version <= versions[dataset.root]
                ]
            )
            for dataset in (self.customers, self.purchases)
        )
        return join_purchases(customers, purchases).withColumn(
            "refresh_round", lit(max(versions.values()))
        )


def stream_refresh_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the batches in order while the consumer runs asynchronously, and return its final output."""
    live_join = LiveJoin(spark, new_folder(spark, "live_join"))
    customers, purchases = read_tables(
        spark, data_dir, "customer_info", "product_purchases"
    )
    query = live_join.start(poll_seconds=0.05)
    try:
        for batch_no, batch_dfs in align_batches(
            {live_join.customers: customers, live_join.purchases: purchases}
        ):
            live_join.publish(batch_no, batch_dfs)
        wait_until_caught_up(query)
    finally:
        query.stop()
    return live_join.joined.read_newest_or_empty()
