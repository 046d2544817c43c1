"""Structured Streaming jobs that keep crosswalk tables current as postal-code links arrive."""

from smallarea.streaming.postal import (
    run_crosswalk_stream,
    run_zone_counts_stream,
    streamed_crosswalk,
    streamed_zone_counts,
)

__all__ = ["run_crosswalk_stream", "run_zone_counts_stream", "streamed_crosswalk", "streamed_zone_counts"]
