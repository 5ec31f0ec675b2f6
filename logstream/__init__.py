"""logstream: Spark jobs for mobile-app start-up logs, keyed event lines and text notes.

Every job is a plain DataFrame function that runs on a batch table or on a
Structured Streaming input. Packages:

- ``functions``: column expressions (JSON log decoding, line parsing, tokens,
  time buckets, record rendering).
- ``operators``: DataFrame operators (ingest with quarantine, routing,
  event-time and arrival-time windows, sessions, ordered counts, word count).
- ``sources``: readers for tables, topics and landing folders.
- ``sinks``: writers for files, relational tables, topics, hashes and
  document indexes.
- ``streaming``: checkpointed streaming jobs and their micro-batch rules.
- ``plans``: end-to-end jobs over a folder of input tables.
"""

from logstream.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
