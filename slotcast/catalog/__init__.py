"""The capture service's catalog: recorders, folders, sessions, users, groups and notes.

The service handles one API call at a time. These modules process an entire call log as a batch.
"""
