"""Streaming jobs that update tables incrementally as records arrive.

Records may arrive a year late and out of order, so these jobs avoid watermarks, which would drop
them. Spark's checkpoint determines the contents of each micro-batch, and each batch uses its batch
ID as the table version. A batch replayed after a restart therefore overwrites its own output.
"""
