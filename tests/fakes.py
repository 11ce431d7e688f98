"""In-memory stand-ins for external stores, for tests only.

Each fake appends what it receives to a file under a folder given by the
test, so the writes made inside Spark tasks can be read back afterwards.
"""

from __future__ import annotations

import json
import os
import uuid


class FileLog:
    def __init__(self, folder: str):
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")
        self.f = open(self.path, "a", encoding="utf-8")

    def write(self, record) -> None:
        self.f.write(json.dumps(record, ensure_ascii=False) + "\n")

    def close(self) -> None:
        self.f.close()


def read_log(folder: str) -> list:
    out = []
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name), encoding="utf-8") as f:
            out.extend(json.loads(line) for line in f)
    return out


class FakeHash(FileLog):
    def hset_many(self, hash_name, pairs):
        for field, value in pairs:
            self.write([hash_name, field, value])


class FakeWideColumn(FileLog):
    def put_many(self, table, cells):
        for cell in cells:
            self.write([table, *cell])


class FakeQueue(FileLog):
    def publish(self, queue, body):
        self.write([queue, body])


class FakeIndex(FileLog):
    """Answers bulk requests: documents whose user_id starts with ``reject`` are
    rejected ``rejections`` times, ``bad`` ones are malformed, ``boom`` fails."""

    def __init__(self, folder: str, rejections: int = 2):
        super().__init__(folder)
        self.seen: dict[str, int] = {}
        self.rejections = rejections

    def bulk(self, index, docs):
        replies = []
        for doc_id, d in docs:
            key = json.dumps(d, sort_keys=True, default=str)
            uid = str(d.get("user_id"))
            if uid.startswith("boom"):
                replies.append((500, "internal_server_error"))
                continue
            if uid.startswith("bad"):
                replies.append((400, "mapper_parsing_exception"))
                continue
            if uid.startswith("reject") and self.seen.get(key, 0) < self.rejections:
                self.seen[key] = self.seen.get(key, 0) + 1
                replies.append((429, "es_rejected_execution_exception"))
                continue
            self.write([index, doc_id, d])
            replies.append((201, None))
        return replies


class FakeGeocoder:
    """Replies taken from a dict keyed by (lng, lat); a missing key raises."""

    def __init__(self, replies):
        self.replies = replies

    def reverse_geocode(self, lng, lat):
        reply = self.replies.get((lng, lat))
        if reply is None:
            raise TimeoutError("no reply")
        return reply


class FakeConnection:
    """A database connection that keeps the ledger's rows and the moves of staged rows; ``fail`` breaks the moves."""

    def __init__(self):
        self.ledger, self.moved, self.fail = set(), [], False
        self.open_ledger, self.open_moves = set(), []

    def setAutoCommit(self, on):
        assert not on

    def prepareStatement(self, sql):
        return FakeStatement(self, sql)

    def commit(self):
        self.ledger |= self.open_ledger
        self.moved += self.open_moves
        self.rollback()

    def rollback(self):
        self.open_ledger, self.open_moves = set(), []


class FakeStatement:
    def __init__(self, connection, sql):
        self.connection, self.sql, self.values = connection, sql, {}

    def setString(self, at, value):
        self.values[at] = value

    setLong = setString

    def executeQuery(self):
        rows = iter([True] if (self.values[1], self.values[2]) in self.connection.ledger else [])
        return type("Rows", (), {"next": lambda _self: next(rows, False)})()

    def executeUpdate(self):
        if self.values:
            self.connection.open_ledger.add((self.values[1], self.values[2]))
        elif self.connection.fail:
            raise OSError("connection lost")
        else:
            self.connection.open_moves.append(self.sql)


class FakeColumnStore:
    """Keeps one file per insert token; ``broken`` names a block whose insert arrives but seems to fail, once."""

    def __init__(self, folder, broken=None):
        self.folder, self.broken = folder, broken

    def insert(self, table, columns, rows, token):
        path = os.path.join(self.folder, token)
        if os.path.exists(path):
            with open(path) as f:
                assert json.load(f) == [table, columns, [list(r) for r in rows]]
            return
        with open(path, "w") as f:
            json.dump([table, columns, rows], f)
        if self.broken and self.broken in token:
            raise OSError("connection lost")
