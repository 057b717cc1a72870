"""Loading CSV archive files into the typed comment table as they arrive in a folder.

The file stream remembers which files it has taken, and every batch is
committed as a whole, so a file's records appear together, once. Records are
read and typed once: accepted and rejected ones are two partitions of one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadscope.sources import archive


def start_folder_ingest(spark: SparkSession, folder: str, table_path: str, checkpoint_path: str, header: bool = True,
                        max_files: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Append the records of new CSV files below ``folder`` to the table at ``table_path``.

    ``max_files`` bounds the files of one batch. A file must be complete when
    it appears in the folder; one that stays there is not read again.
    """
    reader = spark.readStream.schema(archive.RAW_SCHEMA).options(**archive.csv_options(header), recursiveFileLookup=True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    records = archive.records(reader.csv(folder), F.col("_metadata.file_path").alias("file_path"))
    return (records.writeStream.format("parquet").partitionBy("outcome")
            .option("path", table_path).option("checkpointLocation", checkpoint_path)
            .outputMode("append").trigger(**(trigger or {"availableNow": True})).start())


def accepted_comments(spark: SparkSession, table_path: str) -> DataFrame:
    """Typed comments of all files loaded so far."""
    return spark.read.parquet(table_path).where("outcome = 'accepted'").select(*archive.TYPED_COLUMNS)


def rejected_records(spark: SparkSession, table_path: str) -> DataFrame:
    """Quarantined records with their file and the reason."""
    return spark.read.parquet(table_path).where("outcome = 'rejected'").select("file_path", "reason", "raw_line")
