"""Keep customers, purchases and their join in sync under a shared version number."""

from collections.abc import Mapping
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sluiceway.operators.sizes import repartition_for_parallelism
from sluiceway.operators.transforms import drop_incomplete
from sluiceway.plans.sales.joining import JOINED_COLUMNS, join_purchases
from sluiceway.sources.versions import GZIP_CSV, VersionedDataset
from sluiceway.sources.warehouse import (
    CUSTOMER_COLUMNS,
    PURCHASE_COLUMNS,
    align_batches,
    read_tables,
)
from sluiceway.workspace import cached, new_folder, run_concurrently


class VersionedJoin:
    """Three versioned CSV datasets under one root: ``customers``, ``purchases`` and ``joined``.

    The shared version is the latest saved join version plus one. It only advances when a join
    completes, so an interruption at any point cannot skip or reuse a version.

    Every version is a full snapshot and is retained, so files are compressed unless ``file_format`` is ``csv``.
    """

    def __init__(
        self, spark: SparkSession, root: str, file_format: str = GZIP_CSV
    ) -> None:
        self.customers = VersionedDataset(
            spark, f"{root}/customers", CUSTOMER_COLUMNS, file_format
        )
        self.purchases = VersionedDataset(
            spark, f"{root}/purchases", PURCHASE_COLUMNS, file_format
        )
        self.joined = VersionedDataset(
            spark, f"{root}/joined", JOINED_COLUMNS, file_format
        )

    def current_version(self) -> int:
        """Return the version that inputs are currently published under."""
        return (self.joined.latest() or 0) + 1

    def publish(self, snapshots: Mapping[VersionedDataset, DataFrame]) -> None:
        """Drop incomplete rows from one or both inputs and publish the rest, overwriting the current version."""
        self._publish_clean(
            {dataset: drop_incomplete(df) for dataset, df in snapshots.items()}
        )

    def join_if_ready(self, batch_no: int | None = None) -> bool:
        """Publish the join if both inputs have the current version, and return whether it was published."""
        version = self.current_version()
        ready = self.customers.is_complete(version) and self.purchases.is_complete(
            version
        )
        if ready:
            joined = join_purchases(
                self.customers.read(version), self.purchases.read(version)
            )
            self.joined.publish(joined, version, batch_no=batch_no)
        return ready

    def apply_deliveries(self, customers: DataFrame, purchases: DataFrame) -> None:
        """Process each batch after the last joined one: publish the changed inputs, then join if both are ready.

        Each table is cleaned once and cached, and its snapshots are filtered from the cached result.
        """
        last_join_version = self.joined.latest()
        last_batch_no = (
            None
            if last_join_version is None
            else self.joined.details(last_join_version)["batch_no"]
        )
        inputs = {self.customers: customers, self.purchases: purchases}
        with ExitStack() as stack:
            cleaned = {
                dataset: stack.enter_context(
                    cached(repartition_for_parallelism(drop_incomplete(df)))
                )
                for dataset, df in inputs.items()
            }
            for batch_no, changed in align_batches(inputs, after=last_batch_no):
                self._publish_clean(
                    {
                        dataset: cleaned[dataset].filter(f"batch_no <= {batch_no}")
                        for dataset in changed
                    }
                )
                self.join_if_ready(batch_no)

    def _publish_clean(self, snapshots: Mapping[VersionedDataset, DataFrame]) -> None:
        version = self.current_version()
        run_concurrently(
            self.joined.spark,
            [
                partial(dataset.publish, df, version)
                for dataset, df in snapshots.items()
            ],
        )


def versioned_customer_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and join all batches in order, and return every version of the join."""
    store = VersionedJoin(spark, new_folder(spark, "versioned_join"))
    store.apply_deliveries(
        *read_tables(spark, data_dir, "customer_info", "product_purchases")
    )
    return store.joined.read_versions()
