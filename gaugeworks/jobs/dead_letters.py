"""Split recorded messages into accepted and rejected, and repair and republish dead letters."""

from pyspark.sql import DataFrame

from gaugeworks.jobs.quarantine import Quarantine
from gaugeworks.operators import messages
from gaugeworks.operators.frames import cached, repartition_small_scan
from gaugeworks.schemas import VALUES_DDL
from gaugeworks.sources.tables import TableLayout, Table
from gaugeworks.sources.topics import Topic

ACCEPTED_MESSAGES = TableLayout(
    f"message_id bigint, publish_time timestamp, sensor string, timestamp bigint, {VALUES_DDL}"
)


def split_messages(
    deliveries: DataFrame, accepted_table: str, quarantine: Quarantine
) -> None:
    """Write valid deliveries as typed rows and quarantine the rest with their payload and reason."""
    target = Table(deliveries.sparkSession, accepted_table, ACCEPTED_MESSAGES)
    validated = messages.validate_messages(repartition_small_scan(deliveries))
    quarantine.keep(messages.filter_rejected_messages(validated))
    target.replace(messages.filter_accepted_messages(validated))


def republish_repaired(
    rejected: DataFrame, topic: Topic, repaired_table: str, quarantine: Quarantine
) -> None:
    """Deduplicate and repair rejected messages, then publish those that pass validation.

    ``repaired_table`` records each published message under its original message id. Messages that
    cannot be repaired are quarantined with their original payload.
    """
    target = Table(rejected.sparkSession, repaired_table, ACCEPTED_MESSAGES)
    dead_letters = rejected.select("message_id", "publish_time", "payload").distinct()
    with cached(messages.repair_messages(dead_letters)) as validated:
        quarantine.keep(messages.filter_rejected_messages(validated))
        target.replace(messages.filter_accepted_messages(validated))
    topic.publish(messages.encode_messages(target.read()))
