"""Column expressions.

All expressions use built-in Spark functions, work in both batch and streaming queries, and are
independent of the session's ANSI mode and time zone. Invalid input returns null instead of raising.
"""
