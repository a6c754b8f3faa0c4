"""Landed text files and pattern folders read from storage."""

import os
import tempfile

from logweave.operators import grok
from logweave.sources.landing import read_landed_lines


def test_landed_lines_become_messages(spark):
    folder = tempfile.mkdtemp(prefix="logweave-landed-")
    # Made-up receiver output for the test: CRLF endings and an empty line.
    with open(os.path.join(folder, "part-1.txt"), "w", encoding="utf-8", newline="") as f:
        f.write("first line\r\n\nsecond line é\nlast")
    got = sorted(r.message for r in read_landed_lines(spark, folder).collect())
    assert got == ["first line", "last", "second line é"]


def test_pattern_directory_from_files(spark):
    folder = tempfile.mkdtemp(prefix="logweave-patterns-")
    with open(os.path.join(folder, "10-base.patterns"), "w", encoding="utf-8") as f:
        f.write("# comment\nWORD [a-z]+\nNUM [0-9]+   \n")
    with open(os.path.join(folder, "20-more.patterns"), "w", encoding="utf-8") as f:
        f.write("WORD [A-Za-z]+\nPAIR %{WORD}=%{NUM}\n")
    lines = grok.load_pattern_directory(spark, folder)
    got = {r.name: (r.regex, r.file_name, r.line_no) for r in grok.pattern_dictionary(lines).collect()}
    assert got == {
        "WORD": ("[A-Za-z]+", "20-more.patterns", 1),
        "NUM": ("[0-9]+", "10-base.patterns", 3),
        "PAIR": ("%{WORD}=%{NUM}", "20-more.patterns", 2),
    }


def test_missing_pattern_directory_is_empty(spark, caplog):
    missing = os.path.join(tempfile.mkdtemp(prefix="logweave-patterns-"), "absent")
    lines = grok.load_pattern_directory(spark, missing)
    assert lines.count() == 0
    assert any("missing" in r.message for r in caplog.records)


def test_empty_pattern_directory_is_empty(spark, caplog):
    folder = tempfile.mkdtemp(prefix="logweave-patterns-")
    lines = grok.load_pattern_directory(spark, folder)
    assert lines.count() == 0
    assert any("empty" in r.message or "missing" in r.message for r in caplog.records)


def test_landed_lines_stream_resumes_from_checkpoint(spark):
    from logweave.sources.landing import stream_landed_lines

    root = tempfile.mkdtemp(prefix="logweave-landed-stream-")
    landing, out, checkpoint = (os.path.join(root, d) for d in ("landing", "out", "checkpoint"))
    os.makedirs(landing)

    def land(name, text):
        with open(os.path.join(landing, name), "w", encoding="utf-8") as f:
            f.write(text)

    def run():
        query = (
            stream_landed_lines(spark, landing)
            .select("message")
            .writeStream.format("parquet")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start(out)
        )
        query.awaitTermination()

    land("a.txt", "one\ntwo\n")
    run()
    land("b.txt", "three\n")
    run()
    assert sorted(r.message for r in spark.read.parquet(out).collect()) == ["one", "three", "two"]
