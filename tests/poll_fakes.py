"""Stand-ins for a key-value store and a queue, for tests only."""

from datetime import datetime, timezone


class _Hash:
    def hgetall(self, name):
        # Field values are made up for the test.
        return {"11000": "Mingze", "11001": " 林 "}


def make_hash():
    return _Hash()


class _Queue:
    messages = [{"delivery_id": i, "received_at": datetime(2024, 3, 1, tzinfo=timezone.utc),
                 "correlation_id": f"c{i}", "body": f"MQ message {i}"} for i in range(3)]

    def available(self, queue):
        return len(self.messages)

    def peek(self, queue, start, count):
        return self.messages[start:start + count]

    def ack(self, queue, upto):
        pass


def make_queue():
    return _Queue()
