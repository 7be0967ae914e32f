"""Jobs over JSON-lines archive files in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from birdlens.session import new_work_dir, use_utc
from birdlens.sources.lines import read_lines
from birdlens.sources.store import scan_tweets
from birdlens.streaming import ingest as I


def ingest_folder(spark: SparkSession, folder: str, work: str | None = None,
                  max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Stream every archive file under ``folder`` into a new tweet store.

    Returns the stored tweets and the quarantined lines (``path, line_no,
    value, reason``).  The smallest (path, line_no) wins per tweet id.
    """
    use_utc(spark)
    work = work or new_work_dir(spark, "ingest-files")
    lines = read_lines(spark, folder, stream=True, max_files_per_trigger=max_files_per_trigger)
    I.run_to_end(I.start_ingest(lines, f"{work}/store", f"{work}/checkpoint", spec=I.LINES,
                                rejects_path=f"{work}/rejects", trigger={"availableNow": True}))
    refused = spark.read.parquet(f"{work}/rejects").select("path", "line_no", "value", "reason")
    return scan_tweets(spark, f"{work}/store"), refused
