"""Structured Streaming jobs.

Each ``run_*`` function accepts any *run* (see :mod:`streamlens.streaming.runs`), replayed or live.
Jobs that take ``(spark, data_dir)`` apply them to the lab's tables and accept these ``options``:

* ``folder``: the run's output and checkpoint location; pass the same folder to resume.
* ``batch_bytes``: the approximate input size of a micro-batch.
* ``max_steps`` (replays): pause after this many micro-batches.
* ``trigger_ms``: the trigger interval; if set, all runs except replays keep polling for new files.
* ``live`` (window jobs): stream the table in wall-clock time instead of replaying it.
* ``strict`` (jobs that parse lines or match legs): fail on an invalid line or a conflicting leg.
"""
