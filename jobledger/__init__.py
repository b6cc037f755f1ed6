"""Spark jobs that turn captured job-board pages into snapshots, tracker sheets and market reports."""

__version__ = "0.1.0"
