"""Generate failure alerts from the task log stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sluiceway.plans.workflows.failures import build_failure_alerts
from sluiceway.plans.workflows.task_runs import ATTEMPT_KEY
from sluiceway.sources.versions import VersionedDataset
from sluiceway.streaming.queries import deduplicate_stream, start_foreach_batch

_ALERT_COLUMNS = """
    dag_id STRING, execution_date TIMESTAMP, task_id STRING, try_number INT,
    recipient STRING, subject STRING, body STRING
"""


class LiveFailureAlerts:
    """Appends one alert to a table as soon as an attempt fails with no retries left. No email is sent.

    The streaming state holds only the keys of failed attempts, so that duplicate log rows do not alert again.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        self._alerts = VersionedDataset(spark, f"{root}/alerts", _ALERT_COLUMNS)

    def start(
        self, attempts: DataFrame, dags: DataFrame, poll_seconds: float | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query over task attempts."""

        def write_batch(failures: DataFrame, batch_id: int) -> None:
            if not self._alerts.is_complete(batch_id):
                self._alerts.publish(build_failure_alerts(failures, dags), batch_id)

        failed = attempts.filter("state = 'failed'")
        return start_foreach_batch(
            deduplicate_stream(failed.select(*ATTEMPT_KEY)),
            "update",
            write_batch,
            self._root,
            poll_seconds,
        )

    def read(self) -> DataFrame:
        """Read all alerts written so far."""
        return self._alerts.read_versions().drop("version")
