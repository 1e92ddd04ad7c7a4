"""Score streaming messages against stored models."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaugeworks.functions.measures import is_plausible
from gaugeworks.functions.times import HOUR, period_number
from gaugeworks.models.outliers import FEATURE_COLUMNS, GAUSSIAN_MODELS, score_readings
from gaugeworks.operators.frames import cached
from gaugeworks.operators.messages import decode_readings
from gaugeworks.sources.tables import TableLayout, Table
from gaugeworks.streaming.runtime import MicroBatch, StreamRun

OUTLIER_SCORES_LAYOUT = TableLayout(
    "message_id bigint, publish_time timestamp, sensor string, timestamp timestamp, score double, "
    "is_outlier boolean, hour bigint, batch string",
    ("hour", "batch"),
)

_MESSAGE_KEY = ["message_id", "publish_time"]


def start_outlier_scores(
    deliveries: DataFrame, run: StreamRun, model_table: str, table: str
) -> list[StreamingQuery]:
    """Append an outlier score for each valid, plausible message, deduplicating redeliveries.

    Models are reloaded for every batch, so retraining does not require a restart.
    """
    models = Table(deliveries.sparkSession, model_table, GAUSSIAN_MODELS)
    scores = Table(deliveries.sparkSession, table, OUTLIER_SCORES_LAYOUT).create()

    def process_batch(batch: MicroBatch) -> None:
        incoming = batch.rows.distinct()
        with cached(incoming), batch.known_keys(
            scores, incoming, _MESSAGE_KEY
        ) as existing_keys:
            unscored = incoming.join(existing_keys, _MESSAGE_KEY, "left_anti")
            scored = score_readings(unscored, models.read())
            batch.append_once(scores, scored.hint("rebalance", "hour"))

    plausible_readings = (
        decode_readings(deliveries)
        .filter(is_plausible(*FEATURE_COLUMNS))
        .select(*_MESSAGE_KEY, "sensor", "timestamp", *FEATURE_COLUMNS)
        .withColumn("hour", period_number("publish_time", HOUR))
    )
    return [run.each_batch("scores", plausible_readings, process_batch)]
