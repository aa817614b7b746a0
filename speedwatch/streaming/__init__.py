"""Structured Streaming jobs: detection from camera messages and live views of the change feed.

Every sink is written per micro-batch into a folder named for the batch id and replaced as a
whole when Spark replays that batch after a failure, so a replay never duplicates rows.
Readers deduplicate against earlier batches by content-derived keys.
"""
