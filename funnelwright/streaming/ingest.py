"""Streaming ingestion of CSV exports into the raw layer."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from funnelwright.operators.joins import union_all
from funnelwright.plans.raw_layer import RawLayer
from funnelwright.sources import csv_exports
from funnelwright.storage.files import ListedFile
from funnelwright.storage.scratch import ScratchDir
from funnelwright.storage.warehouse import Warehouse
from funnelwright.streaming.live_job import StreamingJob

_RESULT_SCHEMA = "file_name string, source_table string, header_ok boolean, loaded_lines long, rejected_lines long"


class FileIngest(StreamingJob):
    """Appends each new file under ``<landing>/<source name>/`` to its raw table, exactly once.

    Files must appear atomically, for example through a rename. Files that Spark's file source skips are loaded
    with the next batch, or when the job finishes. The raw layer deduplicates files by content, so neither a
    retried batch nor a file already ingested by another loader creates duplicates. The result is the manifest.
    """

    name = "file_ingest"
    inputs = ()

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.raw = RawLayer(warehouse)
        self._landing = ""
        self._swept: set[ListedFile] = set()

    def open_streams(self, landing: str) -> list[DataFrame]:
        self._landing = landing
        return [csv_exports.read_text_stream(self.spark, landing)]

    def writers(self, text_stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "files": text_stream.writeStream.foreachBatch(
                lambda batch_df, _: self._load(batch_df)
            )
        }

    def finish(self) -> None:
        self._load()

    def _load(self, *text_dfs: DataFrame) -> None:
        skipped_files = (
            set(csv_exports.list_skipped_exports(self.spark, self._landing))
            - self._swept
        )
        if text_dfs or skipped_files:
            with ScratchDir(self.spark, "ingest") as scratch:
                text_df = union_all(
                    [
                        *text_dfs,
                        *csv_exports.read_skipped_exports(
                            self.spark, self._landing, skipped_files, scratch
                        ),
                    ]
                )
                self.raw.add_files(
                    csv_exports.materialize_parsed_lines(
                        csv_exports.parse_text(text_df, scratch), scratch
                    ),
                    loaded_at=None,
                )
            self._swept |= skipped_files

    def result(self) -> DataFrame:
        schema = StructType.fromDDL(_RESULT_SCHEMA)
        if not self.raw.manifest.exists():
            return self.spark.createDataFrame([], schema)
        return self.raw.manifest.read().select(*schema.names)
