"""Spark jobs that turn raw video, chart, post and property data into reporting tables."""

__version__ = "0.1.0"
