"""Delivery of queue records with an acknowledgement for each, exactly once.

A topic is a folder. Every task sends its records to a file of its own and then
asks the storage how many it holds; that answer is the acknowledgement. Spark
passes the answers of one successful attempt per task to the writer's ``commit``,
which names their files in one small list. Consumers read listed files only, so
whatever a failed or repeated attempt has sent is never seen.

Records for partitions that are not available are refused. They go to a second
file per task, from which they can be reported and sent again.

The files are written by Python tasks, so the folder has to be on a file system
that pyarrow can open: a shared path, HDFS or an object store.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

RECORD_SCHEMA = "topic string, partition int, offset bigint, seq bigint, key binary, value string"
LANDED, REFUSED = "landed", "refused"


@dataclass
class Acknowledged(WriterCommitMessage):
    """The files of one task, by what became of their records."""

    files: dict[str, str]


class _Outbox:
    """A file of records, made with the first of them."""

    def __init__(self, files: FileSystem, path: str):
        self.files, self.path, self.sent, self.writer = files, path, 0, None

    def send(self, records: pa.Table) -> None:
        if records.num_rows:
            self.writer = self.writer or pq.ParquetWriter(self.path, records.schema, filesystem=self.files, compression="zstd")
            self.writer.write_table(records)
            self.sent += records.num_rows

    def acknowledge(self) -> bool:
        """Whether there are records, once the storage has confirmed all of them."""
        if self.writer is None:
            return False
        self.writer.close()
        held = pq.read_metadata(self.path, filesystem=self.files).num_rows
        if held != self.sent:
            raise OSError(f"{self.path} holds {held} of {self.sent} records")
        return True

    def discard(self) -> None:
        if self.writer is not None:
            self.writer.close()
            self.files.delete_file(self.path)


class TopicWriter(DataSourceArrowWriter):
    """Sends records with an ``available`` column to the topic in ``folder``."""

    def __init__(self, folder: str):
        self.folder, self.delivery = folder, uuid.uuid4().hex

    def _open(self, *names: str) -> tuple[FileSystem, list[str]]:
        files, root = FileSystem.from_uri(self.folder)
        for name in names:
            files.create_dir(f"{root}/{name}", recursive=True)
        return files, [f"{root}/{name}" for name in names]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Acknowledged:
        files, folders = self._open(LANDED, REFUSED)
        name = f"{self.delivery}-{uuid.uuid4().hex}.parquet"
        landed, refused = (_Outbox(files, f"{folder}/{name}") for folder in folders)
        try:
            for batch in iterator:
                records = pa.Table.from_batches([batch])
                available = pc.fill_null(records["available"], False)
                records = records.drop_columns("available")
                landed.send(records.filter(available))
                refused.send(records.filter(pc.invert(available)))
            return Acknowledged({kind: name for kind, box in ((LANDED, landed), (REFUSED, refused)) if box.acknowledge()})
        except BaseException:
            landed.discard()
            refused.discard()
            raise

    def commit(self, messages: list[Acknowledged | None]) -> None:
        files, (folder,) = self._open("deliveries")
        names = [f"{kind}/{name}" for m in messages if m for kind, name in m.files.items()]
        # Consumers ignore names with an underscore, so the list appears as a whole.
        with files.open_output_stream(f"{folder}/_{self.delivery}") as out:
            out.write("\n".join(names).encode())
        files.move(f"{folder}/_{self.delivery}", f"{folder}/{self.delivery}")

    def abort(self, messages: list[Acknowledged | None]) -> None:
        files, folders = self._open(LANDED, REFUSED)
        paths = dict(zip((LANDED, REFUSED), folders))
        for message in messages:
            for kind, name in (message.files if message else {}).items():
                files.delete_file(f"{paths[kind]}/{name}")


class TopicSink(DataSource):
    """``df.write.format("acknowledged_topic").option("path", folder)``."""

    @classmethod
    def name(cls) -> str:
        return "acknowledged_topic"

    def writer(self, schema, overwrite: bool) -> TopicWriter:
        if overwrite:
            raise ValueError("a topic is only ever added to; write with mode 'append'")
        return TopicWriter(self.options["path"])


def deliver(records: DataFrame, folder: str) -> None:
    """Send records (``RECORD_SCHEMA`` and ``available``) to a topic folder; each task sends its own in order of offset."""
    records.sparkSession.dataSource.register(TopicSink)
    ordered = records.sortWithinPartitions("topic", "partition", "offset")
    ordered.write.format(TopicSink.name()).option("path", folder).mode("append").save()


def _delivered(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    files, root = FileSystem.from_uri(folder)
    if files.get_file_info(f"{root}/deliveries").type == FileType.NotFound:
        raise FileNotFoundError(f"nothing has been delivered to {folder} yet")
    names = [r.value for r in spark.read.text(f"{folder}/deliveries").collect() if r.value.startswith(f"{kind}/")]
    if not names:
        return spark.createDataFrame([], RECORD_SCHEMA)
    return spark.read.schema(RECORD_SCHEMA).parquet(*(f"{folder}/{name}" for name in names))


def landed_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records that were acknowledged, of every delivery that was completed."""
    return _delivered(spark, folder, LANDED)


def refused_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records whose delivery failed, with the offsets that they would have had."""
    return _delivered(spark, folder, REFUSED)
