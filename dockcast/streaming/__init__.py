"""Structured Streaming jobs that incrementally update stored tables.

Rides can arrive days or weeks late and must still be counted, so no job uses a watermark. State is stored in
RocksDB so that it can grow beyond available memory.
"""
