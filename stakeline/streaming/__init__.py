"""Structured Streaming jobs that incrementally update tables as raw rows land.

Snapshots can arrive years late and no row may be dropped, so there are no watermarks. Unbounded
state is therefore kept in keyed Parquet tables instead of the state store. Each table uses the batch
id as its version number, which gives exactly-once semantics when a batch is replayed after a crash.
"""
