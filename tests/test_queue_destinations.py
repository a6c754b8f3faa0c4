"""Queue records and feeds with options, against the jobs and templates that they are made of."""

import os
import zlib
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from logweave.plans import delivery, messages, parsing
from logweave.sources.tables import read_table
from tests.helpers import rows_of


@pytest.fixture
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_records_follow_the_templates_of_their_destination(spark, tables):
    records = delivery.kafka_destinations_export(spark, tables).persist()
    dated = messages.messages(spark, tables).select("seq", F.coalesce("ts", "received_ts").alias("time"))
    search = records.where("destination = 'search'").select("seq", F.from_json("value", "map<string,string>").alias("m"))
    found = {r.seq: r.m for r in search.collect()}
    for r in messages.format_json(spark, tables).select("seq", F.from_json("json", "map<string,string>").alias("m")).collect():
        assert found[r.seq].items() >= r.m.items() and set(found[r.seq]) - set(r.m) == {"@timestamp"}
    assert {r.seq: r.t for r in dated.select("seq", F.date_format("time", "yyyy-MM-dd'T'HH:mm:ss+00:00").alias("t")).collect()} == {
        seq: m["@timestamp"] for seq, m in found.items()
    }
    quotients = messages.messages(spark, tables).select("seq", "host").join(messages.float_divide(spark, tables).distinct(), "seq")
    assert rows_of(records.where("destination = 'rates'").select("seq", "value")) == rows_of(
        quotients.select("seq", F.concat_ws(" ", "host", "result"))
    )
    hosts = {r.seq: r.host for r in messages.messages(spark, tables).collect()}
    n = read_table(spark, tables, "partition_status").where("topic = 'logs.raw'").count()
    available = {r.partition for r in read_table(spark, tables, "partition_status").where("topic = 'logs.raw' and available").collect()}
    for r in records.where("destination = 'rates'").collect():
        crc = zlib.crc32(hosts[r.seq].encode())
        steps = [(crc + k) % n for k in range(n)]
        assert r.key == crc.to_bytes(4, "little") and r.partition == next((p for p in steps if p in available), steps[-1])
    records.unpersist()
    with pytest.raises(ValueError):
        delivery.QueueDestination("")


def test_tag_feeds_list_the_newest_messages_of_their_tag(spark, tables):
    routed = parsing.tag_routed_outputs(spark, tables).where("route != 'unmatched'")
    counts = {r.route: r.n for r in routed.groupBy("route").agg(F.count("*").alias("n")).collect()}
    feeds = delivery.tag_feeds_export(spark, tables, delivery.FeedTexts("<${TAG}>", "${HOST}", "${MESSAGE}")).collect()
    assert {r.tag: r.n_messages for r in feeds} == counts
    arrived = messages.messages(spark, tables).select("seq", "received_ts")
    for r in feeds:
        own = routed.where(F.col("route") == r.tag).join(arrived.distinct(), "seq").orderBy("received_ts", "seq").collect()
        document = ElementTree.fromstring(r.document)
        texts = lambda name: [e.text or "" for e in document.iter("{http://www.w3.org/2005/Atom}" + name)]
        assert texts("title")[0] == f"<{r.tag}>"
        assert texts("id") == [str(i) for i in range(max(0, len(own) - 100), len(own))]
        assert [t.split() for t in texts("description")] == [(m.message or "").split() for m in own[-100:]]
    with pytest.raises(ValueError):
        delivery.FeedTexts("a", "", "c")
