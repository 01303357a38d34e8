"""Batch jobs that move collector output through the lake to the warehouse."""
