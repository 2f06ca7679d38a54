"""Tables maintained incrementally with Structured Streaming.

Late data is never dropped, so there are no watermarks and state can never be evicted. State is
therefore kept in Parquet tables rather than in Spark's state store. Each batch reads the snapshot
preceding its own version and then writes that version, which makes replaying a batch after a
restart idempotent.
"""
