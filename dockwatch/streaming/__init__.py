"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Log rows can be weeks late or future-dated, and none may be dropped, so no watermark is safe.
Without one, Spark's stateful operators would keep state on the executors indefinitely, with each
hot key in a single task. These jobs store state in Parquet tables instead and update it in
`foreachBatch`, where adaptive query execution splits hot keys. Each micro-batch writes only its
changes, and writes are idempotent so it can be safely replayed after a restart.
"""
