"""The cheapest edits that bring a conversation's turns into order, by block tables.

Roles have to read: perhaps a system turn, then user and assistant in turn,
ending with the assistant; or nothing at all. A turn may be kept (K), given the
role due at its place (R) or deleted (D), and an empty turn of the role due may
be inserted (I).

What the rest of a conversation costs depends only on where the role pattern
stands, so a cost vector has one entry per state. Less their smallest entry,
only a few vectors can occur. The tables hold, for each of them and each block
of ``BLOCK`` turns, the vector in front of the block and what the block adds.
A conversation is read from its end, one lookup per block. The edits are then
traced from its start: each block is expanded backward from the vector behind
it, and of equally cheap edits the first in ASCII order is taken.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

BLOCK = 4

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)
_DUE = (_USER, _USER, _ASSISTANT, _USER)
_ENDS = (_EMPTY, _ASSISTANT)

# Symbols: role initial (u, a, s, another) of a sound turn, the same of a truncated one, a turn that must go.
INITIALS = "uas"
OTHER, TRUNCATED, MUST_GO = 3, 4, 8
SYMBOLS = 9


@dataclass(frozen=True)
class Costs:
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def due_role(state: int) -> str:
    return "assistant" if _DUE[state] == _ASSISTANT else "user"


def state_after(state: int, edit: str, initial: str) -> int:
    """The state behind a turn; ``initial`` counts for kept turns."""
    if edit == "D":
        return state
    return _SYSTEM if edit == "K" and initial == "s" else _DUE[state]


def _kept_state(state: int, symbol: int) -> int | None:
    initial = symbol % 4
    if initial == 2:
        return _SYSTEM if state == _EMPTY else None
    due = _DUE[state]
    return due if initial == (1 if due == _ASSISTANT else 0) else None


class RepairTables:
    """Lookup tables for one set of edit costs."""

    def __init__(self, costs: Costs = Costs()):
        self.costs = costs
        end = self._with_inserts([0 if s in _ENDS else np.inf for s in range(4)])
        self.vectors = [self._normal(end)[0]]
        known, steps, gains = {self.vectors[0]: 0}, [], []
        for vector in self.vectors:                          # grows until no new vector turns up
            row = [self._normal(self._in_front(vector, symbol)) for symbol in range(SYMBOLS)]
            for before, _ in row:
                if before not in known:
                    known[before] = len(self.vectors)
                    self.vectors.append(before)
            steps.append([known[before] for before, _ in row])
            gains.append([gain for _, gain in row])
        self.step, self.gain = np.array(steps), np.array(gains)
        jump, total = np.arange(len(self.vectors))[:, None], np.zeros((len(self.vectors), 1), dtype=np.int64)
        for _ in range(BLOCK):
            total = np.concatenate([total + self.gain[jump, s] for s in range(SYMBOLS)], axis=1)
            jump = np.concatenate([self.step[jump, s] for s in range(SYMBOLS)], axis=1)
        self.block_step, self.block_gain = jump, total
        self.expand = lru_cache(maxsize=1 << 16)(self._expand)

    @staticmethod
    def _normal(costs: list) -> tuple[tuple, int]:
        least = int(min(costs))
        return tuple(int(c) - least for c in costs), least

    def _with_inserts(self, costs: list) -> list:
        for _ in range(3):
            costs = [min(c, self.costs.insert + costs[_DUE[s]]) for s, c in enumerate(costs)]
        return costs

    def _choices(self, behind, symbol: int, state: int) -> dict[str, float]:
        """What deleting, keeping and reroling one turn cost, with all that follows."""
        out = {"D": self.costs.delete + behind[state]}
        if symbol != MUST_GO:
            extra = self.costs.truncated if symbol >= TRUNCATED else 0
            kept = _kept_state(state, symbol)
            if kept is not None:
                out["K"] = extra + behind[kept]
            out["R"] = self.costs.rerole + extra + behind[_DUE[state]]
        return out

    def _in_front(self, behind, symbol: int) -> list:
        return self._with_inserts([min(self._choices(behind, symbol, s).values()) for s in range(4)])

    def _expand(self, behind: int, symbols: bytes, state: int) -> tuple[str, int]:
        """The edits of a block entered in ``state``, and the state behind it."""
        costs = [self.vectors[behind]]
        for symbol in reversed(symbols):
            costs.append(self._in_front(costs[-1], symbol))
        edits = []
        for place, symbol in enumerate(symbols, 1):
            here, after = costs[-place], costs[-place - 1]
            while True:
                choices = self._choices(after, symbol, state)
                choices["I"] = self.costs.insert + here[_DUE[state]]
                edit = min(e for e, cost in choices.items() if cost == here[state])
                edits.append(edit)
                if edit != "I":
                    break
                state = _DUE[state]
            state = state if edit == "D" else _DUE[state] if edit == "R" else _kept_state(state, symbol)
        return "".join(edits), state

    def repair(self, symbols: bytes) -> tuple[int, str]:
        """The least cost and its edits, the first in ASCII order where several cost the same."""
        codes = np.frombuffer(symbols, dtype=np.uint8)
        blocks = len(codes) // BLOCK
        vector, cost = 0, 0
        rest = symbols[blocks * BLOCK:]
        for symbol in reversed(rest):
            cost += self.gain[vector, symbol]
            vector = self.step[vector, symbol]
        numbers = codes[:blocks * BLOCK].reshape(blocks, BLOCK) @ (SYMBOLS ** np.arange(BLOCK - 1, -1, -1))
        behind = np.empty(blocks, dtype=np.int32)
        for i in range(blocks - 1, -1, -1):
            behind[i] = vector
            cost += self.block_gain[vector, numbers[i]]
            vector = self.block_step[vector, numbers[i]]
        cost += self.vectors[vector][_EMPTY]
        state, edits = _EMPTY, []
        for i in range(blocks):
            part, state = self.expand(int(behind[i]), symbols[i * BLOCK:(i + 1) * BLOCK], state)
            edits.append(part)
        part, state = self.expand(0, rest, state)
        edits.append(part)
        while state not in _ENDS:
            edits.append("I")
            state = _DUE[state]
        return int(cost), "".join(edits)


@lru_cache(maxsize=8)
def tables_for(costs: Costs) -> RepairTables:
    return RepairTables(costs)
