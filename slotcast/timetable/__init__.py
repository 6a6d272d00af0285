"""The timetable database: weekly slots, their expansion into events, and the change log."""
