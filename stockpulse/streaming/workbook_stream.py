"""Ingesting uploaded workbooks as they arrive.

Each micro-batch of uploads goes through the same restartable ingest step as
the batch job, under a run id derived from the batch's epoch.  A replayed
epoch rewrites its own folders, an upload older than one already ingested
for its path is skipped, and readers see only runs whose ledger entries
were written, so a stop at any point never leaves duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockpulse.plans.jobs import ingest_uploads


def start_workbook_ingest(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    def handle(batch: DataFrame, epoch_id: int) -> None:
        ingest_uploads(batch.sparkSession, batch, out_dir, run_id=f"epoch-{epoch_id}")

    writer = (stream.select("file_path", "modified_at", "content").writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
