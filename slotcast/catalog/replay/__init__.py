"""Replay the full call log so that each call sees the effects of all earlier calls.

The result matches applying the calls sequentially, but no task ever iterates over the log:

1. ``lifetimes`` finds the calls that create and delete each entity, which turns a point-in-time
   existence check into a join.
2. ``bookings`` decides which recordings are admitted, accounting for reschedules and deletions.
3. ``outcome`` assigns each call a status, using the ``rules`` for its operation.
4. ``tables`` passes the calls that take effect to the bulk operators.

These rules apply where an individual operation leaves the behavior unspecified:

- A call is rejected if a required entity does not exist at that point. In a list of ids, missing
  entities are skipped. Caller permissions are not checked.
- An id belongs to the first call that tries to create it and is never reused. A user key can be
  reused once its user is deleted.
- Deleting a folder cascades to its contents at that point. Deleting a session or an author cascades
  to their notes.
- A recorder is released once the session that reserved it is rescheduled or deleted.
- The log stores no responses, so no call can reference a booked session or a provisioned folder.
"""
