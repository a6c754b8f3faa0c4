"""Acknowledged delivery: every record lands once, also when tasks fail halfway."""

import os
import zlib

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logweave.plans import delivery
from logweave.sinks import queue
from tests.helpers import rows_of

SCHEMA = pa.schema({
    "topic": pa.string(), "partition": pa.int32(), "offset": pa.int64(), "seq": pa.int64(), "key": pa.binary(), "value": pa.string(),
    "available": pa.bool_(),
})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_messages_land_in_order_of_arrival(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    con = duckdb.connect()
    for t in ("log_messages", "partition_status"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    hosts = {h: zlib.crc32(h.encode()) for (h,) in con.execute("SELECT DISTINCT host FROM log_messages").fetchall()}
    keys = pa.table({"host": list(hosts), "crc": pa.array(hosts.values(), pa.int64())})
    con.register("host_keys", keys)
    expected = con.execute(delivery.QUEUE_SYNC_DELIVERY_SQL).fetchall()
    landed = delivery.queue_sync_delivery(spark, tables)
    assert sorted(map(tuple, landed.drop("key").collect())) == sorted(expected) and expected
    owners = dict(con.execute("SELECT seq, host FROM log_messages").fetchall())
    assert all(r.key == hosts[owners[r.seq]].to_bytes(4, "little") for r in landed.select("seq", "key").distinct().collect())


def batches(first, last):
    rows = [{"topic": "t", "partition": i % 2, "offset": i // 2, "seq": i, "key": b"k", "value": "", "available": i % 2 == 0} for i in range(first, last)]
    return pa.RecordBatch.from_pylist(rows, schema=SCHEMA)


def test_a_task_that_fails_halfway_leaves_nothing(spark, tmp_path):
    writer = queue.TopicWriter(str(tmp_path))

    def halfway():
        yield batches(0, 6)
        raise ConnectionError("lost")

    with pytest.raises(ConnectionError):
        writer.write(halfway())
    lost = writer.write(iter([batches(0, 6), batches(6, 10)]))  # sent in full, but its answer never reaches the driver
    again = writer.write(iter([batches(0, 6), batches(6, 10)]))
    with pytest.raises(FileNotFoundError):
        queue.landed_records(spark, str(tmp_path))
    writer.commit([again, writer.write(iter([])), None])
    assert lost.files != again.files
    assert sorted(r.seq for r in queue.landed_records(spark, str(tmp_path)).collect()) == [0, 2, 4, 6, 8]
    assert sorted(r.seq for r in queue.refused_records(spark, str(tmp_path)).collect()) == [1, 3, 5, 7, 9]


def test_a_failed_delivery_can_be_repeated(spark, tmp_path):
    folder = str(tmp_path / "topic")
    records = spark.range(100).selectExpr(
        "'t' topic", "0 partition", "id offset", "id seq", "binary('k') key", "string(id) value", "id != 50 available"
    )
    broken = records.withColumn("value", F.when(F.col("seq") == 99, F.raise_error(F.lit("broken"))).otherwise(F.col("value")))
    with pytest.raises(Exception, match="broken"):
        queue.deliver(broken, folder)
    queue.deliver(records, folder)
    assert rows_of(queue.landed_records(spark, folder)) == rows_of(records.where("available").drop("available"))
    assert [r.seq for r in queue.refused_records(spark, folder).collect()] == [50]
    queue.deliver(records.limit(0), folder)
    assert queue.landed_records(spark, folder).count() == 99
