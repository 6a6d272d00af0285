"""Timetable analytics and lecture-recording schedules on Apache Spark."""

__version__ = "0.1.0"
