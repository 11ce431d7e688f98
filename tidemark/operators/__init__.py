"""DataFrame operators: records, routing, running state, windows and joins."""
