"""End-to-end car batch job: stage a batch, then randomly route it to CSV files or tables."""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sluiceway.functions.literals import create_literal_df
from sluiceway.operators.routing import route_by_random_split, route_by_value
from sluiceway.operators.transforms import union_with_labels
from sluiceway.plans.cars.delivery import (
    deliver_to_files,
    deliver_to_tables,
    stage_listings,
)
from sluiceway.plans.cars.layout import TABLE_OF_CONDITION
from sluiceway.sources.databases import CatalogDatabase, Database
from sluiceway.sources.warehouse import iter_batches, read_table
from sluiceway.workspace import new_folder, run_concurrently

BRANCHES = ("csv", "table")
DEFAULT_SEED = 7

ROUTE_BY_CONDITION = {"New": "new", "Used": "used", "Certified Pre-Owned": "certified"}

LOAD_SUMMARY_COLUMNS = "batch_no INT, condition STRING, branch STRING, staged_rows BIGINT, delivered_rows BIGINT"


def choose_branch(batch_no: int, seed: int = DEFAULT_SEED) -> str:
    """Choose a branch uniformly at random, seeded per batch so that reruns are deterministic."""
    return BRANCHES[Random(f"{seed}/{batch_no}").random() < 0.5]


def _count_cars_by_condition(*dfs: DataFrame) -> list[Counter[str]]:
    """Count cars per known condition in each DataFrame, using a single Spark job."""
    cars = union_with_labels(
        {i: df.select("condition") for i, df in enumerate(dfs)}, "place"
    )
    counts = (
        cars.filter(col("condition").isin(*TABLE_OF_CONDITION))
        .groupBy("place", "condition")
        .count()
        .collect()
    )
    return [
        Counter({condition: count for label, condition, count in counts if label == i})
        for i in range(len(dfs))
    ]


@dataclass(frozen=True)
class CarBatchLoader:
    """Load car batches, using ``output`` for staging and the CSV branch, and ``database`` for the table branch."""

    output: str
    database: Database
    seed: int = DEFAULT_SEED

    def run(
        self, listings: DataFrame, batch_no: int, branch: str | None = None
    ) -> list[tuple]:
        """Stage one batch and write it to the given branch, or a random one, leaving the other branch untouched.

        Returns one summary row per condition, with the number of rows staged and the number written.
        """
        return self.run_all({batch_no: listings}, branch)

    def run_all(
        self, batches: Mapping[int, DataFrame], branch: str | None = None
    ) -> list[tuple]:
        """Load several batches as in ``run``. Staging is concurrent, and each branch writes its batches in order."""
        if branch not in (None, *BRANCHES):
            raise ValueError(f"The branch must be one of {BRANCHES}, not {branch!r}")
        if not batches:
            return []
        spark = next(iter(batches.values())).sparkSession
        tasks = [
            partial(stage_listings, df, f"{self.output}/runs/{batch_no}")
            for batch_no, df in batches.items()
        ]
        staged = {
            batch_no: df
            for batch_no, (df, _) in zip(batches, run_concurrently(spark, tasks))
        }

        def run_branch(name: str) -> list[tuple]:
            routed = [
                batch_no
                for batch_no in sorted(staged)
                if (branch or choose_branch(batch_no, self.seed)) == name
            ]
            return [
                summary
                for batch_no in routed
                for summary in self._deliver(staged[batch_no], batch_no, name)
            ]

        return sorted(
            chain.from_iterable(
                run_concurrently(
                    spark, [partial(run_branch, name) for name in BRANCHES]
                )
            )
        )

    def _deliver(self, staged: DataFrame, batch_no: int, branch: str) -> list[tuple]:
        if branch == "csv":
            attempted, written = _count_cars_by_condition(
                staged, deliver_to_files(staged, f"{self.output}/cars")
            )
        else:
            written, rejected = deliver_to_tables(
                staged, self.database, f"{self.output}/quarantine"
            )
            attempted = written + rejected
        return [
            (batch_no, name, branch, attempted[name], written[name])
            for name in TABLE_OF_CONDITION
        ]


def cars_branch_delivery(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    branch: str | None = None,
) -> DataFrame:
    """Run the car job once per batch and return the load summaries of all runs."""
    loader = CarBatchLoader(
        new_folder(spark, "car_delivery"), CatalogDatabase.new(spark, "cars"), seed
    )
    summaries = loader.run_all(
        dict(iter_batches(read_table(spark, data_dir, "car_details"))), branch
    )
    return create_literal_df(spark, summaries, LOAD_SUMMARY_COLUMNS)


def route_rows(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each row a route by condition and a destination by a seeded random split on registration."""
    routed = route_by_value(
        read_table(spark, data_dir, "car_details"), col("condition"), ROUTE_BY_CONDITION
    )
    return route_by_random_split(
        routed.select("row_id", "registration", "route"), "registration", seed, BRANCHES
    )
