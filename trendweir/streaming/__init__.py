"""Structured Streaming jobs.

Messages can arrive days late and must still be processed, so no job sets a watermark. Results do
not depend on arrival order, batch boundaries or restarts.
"""
