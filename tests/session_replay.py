"""A direct, single-threaded statement of watermarked session windows.

It replays all rows in arrival order with one open-session list per key and
a single global watermark, exactly as a stream processor would.
"""

from __future__ import annotations

MS = 1000


def sessions(rows, gap_us, delay_us=0):
    """rows: iterable of (arrival, key, ts_us). Returns a sorted list of (key, start, end, n)."""
    open_ = {}
    done = []
    wm = None
    for _, key, ts in sorted(rows, key=lambda r: r[0]):
        cur = open_.setdefault(key, [])
        for other_key, lst in open_.items():
            keep = []
            for s in lst:
                if wm is not None and wm >= s[1] - MS:
                    done.append((other_key, *s))
                else:
                    keep.append(s)
            open_[other_key] = keep
        cur = open_[key]
        lo, hi = ts, ts + gap_us
        touching = [s for s in cur if s[0] <= hi and lo <= s[1]]
        if touching:
            rest = [s for s in cur if all(s is not t for t in touching)]
            merged = [min([lo] + [s[0] for s in touching]), max([hi] + [s[1] for s in touching]),
                      1 + sum(s[2] for s in touching)]
            open_[key] = rest + [merged]
        elif wm is not None and hi - MS <= wm:
            pass
        else:
            cur.append([lo, hi, 1])
        wm = ts - delay_us if wm is None else max(wm, ts - delay_us)
    for key, lst in open_.items():
        done.extend((key, *s) for s in lst)
    return sorted(tuple(x) for x in done)
