"""Live churn events from a stream of new and restated snapshots."""

from pyspark.sql import DataFrame

from ebbwatch.incremental.snapshots import KEYS, SnapshotStore, monthly_table
from ebbwatch.operators.labels import churn_events
from ebbwatch.schemas import ACCOUNT
from ebbwatch.sources.scratch import materialise
from ebbwatch.streaming.runner import LiveTable


def live_churn_events(
    updates: DataFrame, export: DataFrame, output_path: str, threshold: float = 25.0
) -> LiveTable:
    """Maintain ``churn_events``, bootstrapped from ``export``. A restatement can create or retract an event."""
    store = SnapshotStore.create(export, output_path)
    events = monthly_table(store.folder, "churn_events")
    if not events.exists():
        events.replace(churn_events(store.table.read(), threshold))

    def apply_batch(batch: DataFrame, batch_label: str) -> None:
        changed = store.merge(batch, batch_label)
        # A snapshot affects events in its own month and the previous one; each event also needs the following month.
        accounts = changed.select(ACCOUNT).distinct()
        months = events.parts_of(changed, (-1, 0))
        snapshots = store.table.read(parts=events.parts_of(changed, (-1, 0, 1))).join(
            accounts, ACCOUNT, "left_semi"
        )
        recomputed = materialise(
            churn_events(snapshots, threshold).where(events.part_number().isin(months))
        )
        existing = events.read(parts=months).join(accounts, ACCOUNT, "left_semi")
        events.upsert(
            recomputed.subtract(existing),
            batch_label,
            deletes=existing.join(recomputed, KEYS, "left_anti"),
        )

    return LiveTable(updates, apply_batch, store.folder, "churn_events")
