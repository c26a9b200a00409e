"""Streaming jobs that update results incrementally as source rows arrive.

Every job reads its input as a stream and upserts only the changed result rows into a
:class:`~tillroll.sources.store.Store` at ``output``. Rerun it with the same ``output`` to resume.
Other sessions can read the result concurrently with ``Store(spark, output).read(table)``.

Rows can arrive weeks late and must still be counted, so the jobs use no watermarks. Per-order and
per-update state is therefore kept in stored tables rather than in executor memory.
"""
