"""Reusable DataFrame transformations.

They are designed for skewed data, where a single hot key may hold a third of all rows, and never
shuffle all of that key's rows to one task.
"""
