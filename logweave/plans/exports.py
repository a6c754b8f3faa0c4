"""Jobs that write their results: each runs a job and puts its table on storage.

These are the entry points a pipeline schedules; the job functions they call
return DataFrames and stay testable without storage.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from logweave.plans import delivery, history, messages, parsing, sources
from logweave.sinks import writers


def export_grok_kafka(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Queue records of parsed messages, one folder per topic."""
    writers.write_records(parsing.grok_kafka_export(spark, tables_dir), out)


def export_logstash_kafka(spark: SparkSession, tables_dir: str, out: str) -> None:
    """JSON event envelopes as queue records, one folder per topic."""
    writers.write_records(delivery.logstash_kafka_export(spark, tables_dir), out)


def export_grok_files(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Enriched messages, one JSON line per message."""
    writers.write_json_lines(parsing.grok_file_export(spark, tables_dir), out)


def export_tag_routes(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Parsed messages, one output folder per route."""
    writers.write_partitioned(parsing.tag_routed_outputs(spark, tables_dir), "route", out)


def export_fan_out(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Every message to every destination folder, from one read of the input."""
    writers.write_partitioned(messages.fan_out(spark, tables_dir), "destination", out)


def export_frames_out(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Outgoing frames, one folder per consumer."""
    writers.write_partitioned(delivery.frames_out(spark, tables_dir), "consumer", out)


def export_atom_feeds(spark: SparkSession, tables_dir: str, out: str) -> None:
    """One Atom document per host."""
    writers.write_documents(delivery.atom_feed_export(spark, tables_dir), "host", "document", out)


def export_tag_feeds(spark: SparkSession, tables_dir: str, out: str) -> None:
    """One Atom document per tag."""
    writers.write_documents(delivery.tag_feeds_export(spark, tables_dir), "tag", "document", out)


def export_kafka_destinations(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Keyed queue records, one folder per queue destination."""
    writers.write_partitioned(delivery.kafka_destinations_export(spark, tables_dir), "destination", out)


def export_bulk_bodies(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Bulk-create request bodies, one row each, in one folder."""
    writers.write_table(delivery.elasticsearch_bulk_export(spark, tables_dir), out, mode="overwrite")


def export_gource(spark: SparkSession, tables_dir: str, out: str) -> None:
    """The activity-visualisation log of stored documents, lines in order."""
    writers.write_ordered_lines(delivery.gource_export(spark, tables_dir), "line_no", "line", out)


def export_gource_logins(spark: SparkSession, tables_dir: str, out: str) -> None:
    """The activity-visualisation log of logins, lines in order."""
    writers.write_ordered_lines(delivery.gource_login_export(spark, tables_dir), "line_no", "line", out)


def export_gource_messages(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Activity-visualisation lines of received messages, appended to a text folder."""
    lines = messages.gource_file_destination(spark, tables_dir).select(F.col("line"))
    lines.write.mode("append").text(out)


def export_monitor_snapshots(spark: SparkSession, tables_dir: str, out: str) -> None:
    """One JSON object of monitor fields per process capture."""
    fields = sources.monitor_process_snapshots(spark, tables_dir)
    writers.write_text_column(sources.snapshot_objects(fields), "json", out)


def export_heartbeats(spark: SparkSession, tables_dir: str, out: str) -> None:
    """One JSON line per heartbeat tick."""
    writers.write_json_lines(sources.heartbeat_file_export(spark, tables_dir), out)


def export_frames_ingest(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Append the messages split from received frames to a message table."""
    writers.write_table(sources.frames_ingest(spark, tables_dir), out)


def export_documents(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Write exported documents projected onto the message schema."""
    writers.write_table(sources.document_ingest(spark, tables_dir), out, mode="overwrite")


def export_message_archive(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Add the messages to an archive by day of arrival; loading the same messages again changes nothing."""
    history.load_archive(history.message_archive(spark, tables_dir), out)


def export_reparsed_archive(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Archived documents enriched by today's rules, as a table."""
    writers.write_table(history.archive_reparse(spark, tables_dir), out, mode="overwrite")
