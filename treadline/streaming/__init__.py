"""Structured Streaming jobs that keep stored tables up to date.

Rows can arrive months late and must not be dropped, so no job sets a watermark. A job uses a streaming aggregation
when its state would be no larger than the result. When every input row must be tracked, as when deduplicating
readings, the state lives in a stored table instead and the Spark query is stateless.
"""
