"""Structured Streaming jobs that keep tables up to date as rows arrive.

No job sets a watermark, so late data is never dropped and results do not depend on batch
boundaries or restarts. State therefore grows with the number of keys; use the RocksDB state store.
"""
