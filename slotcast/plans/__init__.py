"""The import pipeline: plan, store and submit the recordings required by a timetable."""
