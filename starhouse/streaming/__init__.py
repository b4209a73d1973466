"""Structured Streaming versions of the batch jobs. None uses a watermark, so late data is kept."""
