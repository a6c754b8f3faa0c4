"""Written outputs read back equal to the jobs that produced them."""

import collections
import json
import os
import tempfile

from pyspark.sql import functions as F

from logweave.functions.color import golden_ratio_color
from logweave.plans import delivery, exports, messages, parsing, sources


def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_routes_and_destinations_land_in_their_folders(spark, data_root):
    out = tempfile.mkdtemp(prefix="logweave-export-")
    exports.export_tag_routes(spark, tables(data_root), f"{out}/routes")
    exports.export_fan_out(spark, tables(data_root), f"{out}/fan")
    routed = spark.read.parquet(f"{out}/routes")
    expected = parsing.tag_routed_outputs(spark, tables(data_root))
    assert collections.Counter(map(tuple, routed.select(*expected.columns).collect())) == collections.Counter(
        map(tuple, expected.collect())
    )
    folders = sorted(d for d in os.listdir(f"{out}/fan") if d.startswith("destination="))
    assert folders == sorted(f"destination={d}" for d in messages.FAN_OUT_DESTINATIONS)


def test_gource_lines_are_written_in_order(spark, data_root):
    out = tempfile.mkdtemp(prefix="logweave-export-")
    exports.export_gource(spark, tables(data_root), f"{out}/gource")
    parts = sorted(f for f in os.listdir(f"{out}/gource") if f.startswith("part-"))
    written = [line for p in parts for line in open(f"{out}/gource/{p}", encoding="utf-8").read().split("\n") if line]
    expected = [r.line for r in delivery.gource_export(spark, tables(data_root)).orderBy("line_no").collect()]
    assert written == expected


def test_logins_are_coloured_by_account(spark, data_root):
    out = tempfile.mkdtemp(prefix="logweave-export-")
    exports.export_gource_logins(spark, tables(data_root), f"{out}/logins")
    parts = sorted(f for f in os.listdir(f"{out}/logins") if f.startswith("part-"))
    written = [line for p in parts for line in open(f"{out}/logins/{p}", encoding="utf-8").read().split("\n") if line]

    logins = {}
    for r in parsing.parsed_messages(spark, tables(data_root)).where("array_contains(rule_tags, 'auth')").collect():
        pairs = {f.name: f.value for f in r.fields or []} | r.captures
        time = int((r.ts or r.received_ts).timestamp() // 1)
        user = pairs.get("user") or ""
        logins[time, r.seq] = user, f"{time}|{pairs.get('client.ip') or ''}|M|{r.host}/{r.program or ''}/{user}"
    ordered = [logins[key] for key in sorted(logins)]
    ranks = {user: rank for rank, user in enumerate(dict.fromkeys(user for user, _ in ordered), 1)}
    palette = spark.createDataFrame([(r,) for r in ranks.values()], "rank long").select("rank", golden_ratio_color(F.col("rank")))
    colors = dict(map(tuple, palette.collect()))
    assert written == [f"{line}|{colors[ranks[user]]}" for user, line in ordered] and colors[1] == "0C4FF2"

    plain = delivery.ActivityTexts(user="${client.ip}", file="${HOST}/${PROGRAM}/${user}")
    without = delivery.gource_login_export(spark, tables(data_root), plain).orderBy("line_no").collect()
    assert [r.line for r in without] == [line for _, line in ordered]


def test_monitor_objects_and_feeds(spark, data_root):
    out = tempfile.mkdtemp(prefix="logweave-export-")
    exports.export_monitor_snapshots(spark, tables(data_root), f"{out}/monitor")
    objects = [json.loads(r.value) for r in spark.read.text(f"{out}/monitor").collect()]
    fields = sources.monitor_process_snapshots(spark, tables(data_root))
    assert sum(len(o) for o in objects) == fields.count()
    exports.export_atom_feeds(spark, tables(data_root), f"{out}/feeds")
    hosts = [d for d in os.listdir(f"{out}/feeds") if d.startswith("host=")]
    assert len(hosts) == delivery.atom_feed_export(spark, tables(data_root)).count()


def test_every_export_writes_output(spark, data_root):
    import inspect

    out = tempfile.mkdtemp(prefix="logweave-export-")
    for name, fn in inspect.getmembers(exports, inspect.isfunction):
        if not name.startswith("export_"):
            continue
        target = os.path.join(out, name)
        fn(spark, tables(data_root), target)
        written = [f for _, _, files in os.walk(target) for f in files if f.startswith("part-")]
        assert written, name
