"""Structured Streaming jobs.

Each job stores its output and checkpoint in one folder. `writer(stream)` configures the streaming query, which
can be started with any trigger or passed to `run_available_now`; `read()` returns the result as of the last
completed batch. A job restarted on the same folder resumes from its checkpoint. No job sets a watermark, because
late-arriving rows must not be dropped.
"""
