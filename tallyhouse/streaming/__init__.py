"""Structured Streaming jobs that maintain logs, counters, ledgers, stock and revenue.

Records may arrive days late or be delivered twice, and neither may cause data loss. The jobs
therefore use no event-time watermarks: state is kept in RocksDB or in the stored tables, and
results are independent of micro-batch boundaries.
"""
