"""Structured Streaming jobs over the live feed.

Each job stores its state in tables alongside its output, and commits both with the batch ID.
Unlike a keyed stateful operator, this spreads a hot ticker over many tasks, shares all calculations
with the batch jobs, and can update results for arbitrarily late bars. Only windows that must be
finalized use a watermark and Spark's state store.
"""

from barcube.streaming.job import StreamJob, interleaved
from barcube.streaming.replay import replay, replay_together

__all__ = ["StreamJob", "interleaved", "replay", "replay_together"]
