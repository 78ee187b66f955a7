"""freshtable: keep application tables fresh from change streams, on Spark.

A change stream is a set of topics, one per source table, whose messages say
"the row with this key changed".  freshtable reads those messages (from Kafka
or from landed files), takes the key out of each JSON message, cuts the keys
into count-or-time batches per table, routes each batch to the handler of its
table, looks up the current source rows of the changed keys and upserts them
into the target table.  Corrupt messages and failed batches go to a rejects
table instead of stopping the job, and streaming runs resume from their
checkpoint.

Everything is expressed with DataFrames, Spark SQL and Structured Streaming;
Python only builds plans, except for two bounded per-partition helpers
(ordering inside hot groups, heavy-hitter summaries) that run as Arrow-batched
``mapInPandas`` tasks.
"""

from freshtable.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
