"""Structured Streaming jobs. Each starts a query that resumes from its checkpoint on restart.

None of them sets a watermark: every change must be processed, so late data is reported but never
dropped. State therefore grows with the number of distinct keys and is stored in RocksDB.
"""
