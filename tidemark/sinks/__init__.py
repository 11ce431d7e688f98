"""Writers to external stores. Each runs on the executors, one client per task.

Clients come from a caller-supplied factory, so any driver library (or a
test double) can be plugged in; no client module is imported at load time.
"""
