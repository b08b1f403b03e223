"""Checkpoint recovery for queries that stopped before finalizing their windows.

Spark closes windows in a no-data micro-batch after the batch that advanced the watermark. If a
query stops between the two, the restart skips the no-data batch: closed windows are not emitted
until more input arrives, and late rows in that input are still counted. Spark does replay any batch
that is in the offset log but not the commit log, so the missing entry is written before restarting.
"""

import json

from paysieve.sources.files import Folder

_LOG_VERSION = "v1"


def schedule_no_data_batch(checkpoint: Folder) -> None:
    """Add a no-data batch to the offset log if the last batch committed a newer watermark."""
    offset_log = checkpoint / "offsets"
    commit_log = checkpoint / "commits"
    last_batch_id = max(
        (int(name) for name in offset_log.names("") if name.isdecimal()), default=None
    )
    if last_batch_id is None or not (commit_log / str(last_batch_id)).exists():
        return
    version, metadata_json, *offsets = offset_log.read_note(str(last_batch_id)).split(
        "\n"
    )
    if version != _LOG_VERSION:
        raise RuntimeError(f"{offset_log.path} has the unknown format {version!r}")

    metadata = json.loads(metadata_json)
    next_watermark_ms = json.loads(
        commit_log.read_note(str(last_batch_id)).split("\n")[1]
    )["nextBatchWatermarkMs"]
    if next_watermark_ms > metadata["batchWatermarkMs"]:
        next_metadata_json = json.dumps(
            metadata | {"batchWatermarkMs": next_watermark_ms}
        )
        with checkpoint.staging() as staging_dir:
            staging_dir.write_note(
                "batch", "\n".join([version, next_metadata_json, *offsets])
            )
            (staging_dir / "batch").move_to(offset_log / str(last_batch_id + 1))
