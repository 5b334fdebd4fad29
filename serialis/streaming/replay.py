"""Replay historical tables through a streaming job."""

import hashlib
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serialis.sources.folders import Folder
from serialis.streaming.following import StreamingStore, read_parquet_stream


def _stage_deliveries(folder: Folder, df: DataFrame, num_deliveries: int) -> str:
    """Hash-partition file-backed rows into deliveries unless already staged; return the name."""
    name = hashlib.sha256("\n".join(sorted(df.inputFiles())).encode()).hexdigest()[:32]
    if not folder.exists(f"waiting/{name}"):
        temp_path = f"waiting/{uuid.uuid4().hex}.draft"
        delivery_col = F.pmod(F.xxhash64(df.columns[0]), F.lit(num_deliveries))
        bucketed_df = df.withColumn("delivery", delivery_col)
        bucketed_df.write.partitionBy("delivery").parquet(folder.path(temp_path))
        folder.move(temp_path, f"waiting/{name}")
    return name


def replay(
    store: StreamingStore, tables: Mapping[str, DataFrame], num_deliveries: int
) -> None:
    """Stream tables into a store, one stream per table, in several out-of-order deliveries.

    The job stops after each delivery and resumes from its checkpoint for the next, like a scheduled
    run. Deliveries are staged inside the store under a hash of their input file paths, so replaying
    the same files, even from another process, only processes the remaining deliveries.
    """
    folder = store.folder
    names = {
        table: _stage_deliveries(folder, df, num_deliveries)
        for table, df in tables.items()
    }
    for table in tables:
        folder.create_folder(f"inbox/{table}")
    streams = [
        read_parquet_stream(store.spark, folder.path(f"inbox/{table}"), table)
        for table in tables
    ]
    if any(folder.subfolders(f"inbox/{table}") for table in tables):
        store.follow(*streams).awaitTermination()
    for delivery_no in range(num_deliveries):
        destinations = {
            f"waiting/{name}/delivery={delivery_no}": f"inbox/{table}/{name}-{delivery_no}"
            for table, name in names.items()
        }
        pending_paths = list(filter(folder.exists, destinations))
        for staged_path in pending_paths:
            folder.move(staged_path, destinations[staged_path])
        if pending_paths:
            store.follow(*streams).awaitTermination()
