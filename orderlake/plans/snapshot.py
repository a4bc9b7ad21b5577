"""Reporting instant of the archived warehouse snapshot.

Dashboards ask about "today" and "the last hour".  Over a live store that is
the current time; over an archived snapshot it is the instant the snapshot was
taken, so reports over the archive are repeatable.  Every report takes
``as_of`` and defaults to this instant.
"""

SNAPSHOT_AS_OF = "2026-03-14 12:30:00"
