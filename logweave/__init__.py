"""logweave: log-message processing as Spark jobs.

Parses unstructured log lines with ordered grok rules, reshapes messages with
templates, keeps keyed state, builds periodic snapshots and heartbeats, runs
user callbacks, and prepares partitioned payloads for message queues, search
indexes, Atom feeds and activity-visualisation logs.

Every job is an ordinary ``DataFrame -> DataFrame`` transformation (or a
function of ``(spark, tables_dir)`` that reads the input tables and returns
one), so Catalyst plans it and the same operators serve batch and streaming.
"""

__version__ = "0.1.0"
