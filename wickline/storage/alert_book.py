"""The ledger of raised alerts, and the outbox of payloads that a separate sender delivers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.types import StructType

from wickline.functions.messages import payload
from wickline.functions.numbers import collection_literal
from wickline.operators.frames import collect_at_most, conform_to_schema
from wickline.schemas import ALERT_KEY, ALERTS_SCHEMA, CHANNELS_SCHEMA, TEXT, schema
from wickline.session import checkpointed
from wickline.storage.tables import IdempotentAppendTable

OUTBOX_SCHEMA = schema(ALERTS_SCHEMA, CHANNELS_SCHEMA, message=TEXT, payload=TEXT)
MAX_CHANNELS = 1_000


class AlertLedger(IdempotentAppendTable):
    """Append-only table that records the key of every raised alert."""

    def __init__(
        self, spark: SparkSession, path: str, entry_schema: StructType = ALERTS_SCHEMA
    ):
        """`entry_schema` may include non-key columns, which read as null for entries written without them."""
        super().__init__(spark, path, entry_schema, ALERT_KEY)

    def record(
        self, candidates: DataFrame, outbox: "Outbox | None" = None
    ) -> DataFrame:
        """Record and return the candidate alerts, one per key, that are not already in the ledger.

        The outbox is written first and skips existing rows. If the job fails between the two writes, the next run
        treats the same alerts as new, queues no duplicates and completes the ledger write.
        """
        new_alerts = checkpointed(self.unseen(candidates))
        if not new_alerts.isEmpty():
            if outbox is not None:
                outbox.queue(new_alerts)
            self._add(conform_to_schema(new_alerts, self.schema))
        return new_alerts


class Outbox(IdempotentAppendTable):
    """Append-only table with one ready-to-send payload per message and channel."""

    def __init__(self, spark: SparkSession, path: str, channels: DataFrame):
        super().__init__(spark, path, OUTBOX_SCHEMA, [*ALERT_KEY, "channel_id"])
        self.channels = collect_at_most(
            channels.select(*CHANNELS_SCHEMA.names), MAX_CHANNELS
        )
        if self.channels is None:
            raise ValueError(
                f"Every message goes to every channel, so there can be at most {MAX_CHANNELS}"
            )

    def queue(self, messages: DataFrame) -> None:
        """Enqueue each message for every channel of a supported type. Rows need an alert key and a `message`."""
        channels_array = collection_literal(
            [channel.asDict() for channel in self.channels],
            f"array<{CHANNELS_SCHEMA.simpleString()}>",
        )
        channel_messages = messages.select(
            *ALERT_KEY, "message", inline(channels_array)
        )
        self.append(
            channel_messages.withColumn(
                "payload", payload("channel", "target", "message")
            ).dropna(subset="payload")
        )
