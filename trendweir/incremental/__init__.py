"""Tables that are updated incrementally, batch by batch, instead of being rebuilt.

A batch is a named set of raw rows. Updates are idempotent by batch name, so a scheduler can safely
retry a batch after any failure. Late-arriving rows are merged according to their event time.
"""
