"""Structured Streaming versions of the counting and scoring jobs.

Each job takes a streaming DataFrame (for example ``spark.readStream.parquet(inbox)``),
a checkpoint folder and a sink folder, and returns the started ``StreamingQuery``. A
matching ``read_*`` function turns the sink into the current batch-equivalent result.

Exactly-once holds across stops and restarts: sources replay from the offsets logged in
the checkpoint, aggregation state lives in the checkpoint's state store, and every sink
write is idempotent per micro-batch (file-sink metadata log, or one partition per batch
id replaced on replay).
"""
