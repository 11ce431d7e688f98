"""A resource that records its opening and closing, for tests only."""

import os
import uuid


class RecordingResource:
    folder = None

    def __enter__(self):
        self.factor = 2.0
        self.mark = os.path.join(self.folder, uuid.uuid4().hex)
        open(self.mark + ".open", "w").close()
        return self

    def __exit__(self, *exc):
        open(self.mark + ".closed", "w").close()


def make(folder):
    cls = type("Recording", (RecordingResource,), {"folder": folder})
    return cls
