"""Streaming jobs: batch boundaries, re-deliveries and restarts change nothing."""

import os

from compare import normalize
from vivarium.operators import updates
from vivarium.sources import tables
from vivarium.streaming import manifests, snapshots, status


def split_into_files(df, folder, n, order_col):
    """Write ``df`` as ``n`` Parquet files in ``order_col`` order, one file per call."""
    rows = df.orderBy(order_col).collect()
    size = -(-len(rows) // n)
    for i in range(n):
        part = rows[i * size:(i + 1) * size]
        if part:
            df.sparkSession.createDataFrame(part, df.schema).coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    return [f"{folder}/part{i:03d}" for i in range(n)]


def test_current_status_independent_of_batches(spark, data_root, scratch):
    src = tables.status_updates(spark, f"{data_root}/odd")
    staged = split_into_files(src, f"{scratch}/in", 4, "received_at")
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    table, ckpt = f"{scratch}/current", f"{scratch}/ckpt"
    hourly, hckpt = f"{scratch}/hourly", f"{scratch}/hckpt"
    for i, folder in enumerate(staged):
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.rename(f"{folder}/{name}", f"{incoming}/{i:03d}-{name}")
        status.start_current_status(spark, incoming, table, ckpt).awaitTermination()
        status.start_hourly_counts(spark, incoming, hourly, hckpt).awaitTermination()
    got = snapshots.read_latest(spark, table).select(
        "tag_clean", "dod", "dod_recorded_at", "cage", "cage_recorded_at", "n_updates").collect()
    latest = updates.latest_values(updates.distinct_updates(src))
    want = latest.select("key", "dod", "dod_recorded_at", "cage", "cage_recorded_at", "n_updates").collect()
    assert normalize(got) == normalize(want)
    hourly_rows = snapshots.read_latest(spark, hourly)
    assert hourly_rows.groupBy().sum("n_updates").first()[0] == src.select("update_id").distinct().count()
