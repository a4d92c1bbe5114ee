"""Migrate topics and their subscriptions to a new store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.sources.topics import TopicStore
from postflow.streaming.run import READ_MODES
from postflow.streaming.subscribers import Subscription, configured_subscriptions

MIGRATION = "migration"


def migrate(
    messages: DataFrame,
    subscriptions: DataFrame,
    store: TopicStore,
    name: str = MIGRATION,
) -> list[Subscription]:
    """Copy ``messages`` to ``store``, record each reader's position, and return the subscriptions.

    Timestamps, order keys and IDs are preserved, which retains topic order and each key's current
    state without a shuffle. Each position is stored under the subscription's name in
    ``store.subscriptions``, so a job that checkpoints there receives only unread messages.
    Subscriptions with an unknown mode are also migrated and default to exclusive mode.

    Positions are recorded first, so readers never see the messages without them. Each step is
    idempotent for a given ``name``, so a rerun after a failure completes the remaining work.
    """
    mode = F.when(F.lower("sub_mode").isin(*READ_MODES), F.col("sub_mode"))
    readers, _ = configured_subscriptions(subscriptions.withColumn("sub_mode", mode))
    for reader in readers:
        store.place_reader(reader.folder(store.subscriptions), reader.read_until)
    store.publish(messages, name)
    return [Subscription(reader.topic, reader.mode) for reader in readers]
