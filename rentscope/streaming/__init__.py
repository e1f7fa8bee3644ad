"""Structured Streaming jobs.

Each ``*_writer`` function turns a stream into a writer that the caller starts with any trigger. Each ``stream_*``
function replays a stored table through that writer and returns the final result.

No job sets a watermark, because late data in these tables must always be processed. State is therefore retained for
every key, but each micro-batch accesses only the keys it contains.
"""
