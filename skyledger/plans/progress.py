"""Load deliveries in order, checkpointing progress so that interrupted runs can resume."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from skyledger.errors import DataQualityError
from skyledger.storage.journal import Journal

Delivery = TypeVar("Delivery", int, date)


def load_pending_deliveries(
    journal: Journal,
    checkpoint_key: str,
    deliveries: Sequence[Delivery],
    file_listing: DataFrame,
    load_batch: Callable[[Sequence[Delivery]], Mapping[Delivery, dict] | None],
    per_batch: int,
    force_reload: bool = False,
) -> list[Delivery]:
    """Load pending deliveries, given oldest first, in batches of ``per_batch`` and return those loaded.

    Each loaded delivery is checkpointed with the metadata returned by ``load_batch`` and a digest of the
    path, length and modification time of its files in ``file_listing``. Regardless of its age, a delivery
    is reloaded when a file is added, replaced or removed. ``force_reload`` reloads all deliveries.

    A failed batch is bisected until the first failing delivery is isolated, so all earlier deliveries
    are loaded and checkpointed regardless of the batch size.
    """
    checkpoints = journal.get(checkpoint_key, {})
    digest = F.sum(
        xxhash64("path", "length", "modified_at").cast("decimal(38,0)")
    ).cast("string")
    digests = dict(file_listing.groupBy("delivery").agg(digest).collect())

    def is_up_to_date(delivery: str) -> bool:
        checkpoint = checkpoints.get(delivery)
        return isinstance(checkpoint, dict) and checkpoint["files"] == digests.get(
            delivery
        )

    def load_and_checkpoint(batch: Sequence[Delivery]) -> None:
        try:
            metadata = load_batch(batch) or {}
        except (DataQualityError, PySparkException, Py4JJavaError):
            if len(batch) == 1:
                raise
        else:
            checkpoints.update(
                {
                    str(d): {"files": digests.get(str(d)), **metadata.get(d, {})}
                    for d in batch
                }
            )
            journal.put(checkpoint_key, checkpoints)
            return
        load_and_checkpoint(batch[: len(batch) // 2])
        load_and_checkpoint(batch[len(batch) // 2 :])

    pending = [
        delivery
        for delivery in deliveries
        if force_reload or not is_up_to_date(str(delivery))
    ]
    for start in range(0, len(pending), per_batch):
        load_and_checkpoint(pending[start : start + per_batch])
    return pending
