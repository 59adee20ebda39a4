"""Scanning texts for secrets with one deterministic automaton for all rules.

Each rule is a regular expression. Its states are found by subset construction with
leftmost priority: an attempt that began earlier is followed before later ones, and once it
has matched, later ones are dropped. The rules' automata are multiplied into one and
minimised, so a text is read once, byte by byte, however many rules there are. The automaton
reports where a match ends; reading the rule backwards from there finds its start.

Rules must end in a repeated character class, as token formats do. A match then goes on as
long as its characters do, and nothing has to be read twice.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of pattern whose last group (or all, without groups) has min_length bytes."""

    kind: str
    pattern: str
    min_length: int


# Formats of credentials: assignments to a telling name, access key ids, and hexadecimal keys.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}", 32),
)
# Formats that name their issuer, and private keys from their header to the end of the encoded part.
RULES = (
    *BASE_RULES,
    Rule("forge", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]+", 24),
    Rule("private", r"-----BEGIN ((RSA|DSA|EC|OPENSSH|ENCRYPTED) )?PRIVATE KEY-----([A-Za-z0-9+/=\r\n]+)", 64),
)


class _Steps:
    """The positions of one pattern: which byte sets lead from each state to which next states, by priority.

    With backward the pattern is read from its end to its start.
    """

    def __init__(self, pattern: str, backward: bool = False):
        self.order = (lambda items: items) if backward else reversed
        self.free: dict[int, list[int]] = {}  # moves that read nothing, most preferred first
        self.reads: dict[int, tuple[frozenset[int], int]] = {}
        self.end = 0
        self.count = 1
        tree = parser.parse(pattern.encode(), 0)
        self.start = self._build(list(tree), self.end, tree.state.flags & re.IGNORECASE)

    def _new(self) -> int:
        self.count += 1
        return self.count - 1

    def _build(self, items: list, after: int, fold: int) -> int:
        """Builds items from the last to the first, so that each knows what follows it; returns the first state."""
        for kind, value in self.order(items):
            if kind is op.SUBPATTERN:
                _, added, removed, inner = value
                after = self._build(list(inner), after, (fold | added & re.IGNORECASE) & ~removed)
            elif kind is op.BRANCH:
                state = self._new()
                self.free[state] = [self._build(list(b), after, fold) for b in value[1]]
                after = state
            elif kind is op.MAX_REPEAT:
                least, most, inner = value
                if most is op.MAXREPEAT:
                    loop = self._new()
                    self.free[loop] = [self._build(list(inner), loop, fold), after]
                    after = loop
                else:
                    for _ in range(most - least):
                        state = self._new()
                        self.free[state] = [self._build(list(inner), after, fold), after]
                        after = state
                for _ in range(least):
                    after = self._build(list(inner), after, fold)
            else:
                state = self._new()
                self.reads[state] = (self._bytes(kind, value, fold), after)
                after = state
        return after

    @staticmethod
    def _bytes(kind, value, fold: int) -> frozenset[int]:
        if kind is op.LITERAL:
            found = {value}
        elif kind is op.IN and all(k in (op.LITERAL, op.RANGE) for k, _ in value):
            found = {b for k, v in value for b in ([v] if k is op.LITERAL else range(v[0], v[1] + 1))}
        else:
            raise ValueError(f"not supported in a rule: {kind}")
        if fold:
            found |= {ord(c) for b in found if b < 128 and chr(b).isalpha() for c in (chr(b).lower(), chr(b).upper())}
        return frozenset(found)

    def settle(self, states: list[int]) -> tuple[int, ...]:
        """The reading states (and the end) reachable without reading, by priority; nothing after the end."""
        out: list[int] = []
        seen: set[int] = set()
        stack = list(reversed(states))
        while stack:
            s = stack.pop()
            if s in seen:
                continue
            seen.add(s)
            if s in self.free:
                stack.extend(reversed(self.free[s]))
            else:
                out.append(s)
        return tuple(out)


def _rule_table(pattern: str, classes: list[int]) -> tuple[list[list[int]], list[list[bool]]]:
    """Transitions of one rule's search automaton per byte class, and whether each one ends a match.

    A state is a list of attempts by start, each a tuple of pattern states. Attempts that
    began after a matched one can't win and are left out.
    """
    steps = _Steps(pattern)

    def read(attempt: tuple[int, ...], byte: int) -> tuple[int, ...]:
        return steps.settle([steps.reads[s][1] for s in attempt if s != steps.end and byte in steps.reads[s][0]])

    fresh = steps.settle([steps.start])
    numbers, table, ends = {(): 0}, [], []
    order: list[tuple] = [()]
    for state in order:
        matched = bool(state) and steps.end in state[0]
        row, ended = [], []
        for byte in classes:
            after, taken = [], set()
            for attempt in [*state, *([] if matched else [fresh])]:
                # What an earlier attempt already follows, a later one need not.
                moved = tuple(s for s in read(attempt, byte) if s not in taken)
                taken.update(moved)
                if moved:
                    after.append(moved)
            over = matched and not after
            if over:  # the match ended before this byte, which may begin the next one
                after = [a for a in [read(fresh, byte)] if a]
            first = next((k for k, a in enumerate(after) if steps.end in a), None)
            if first:
                raise ValueError("a rule's earlier attempt must not be open when a later one matches: " + pattern)
            key = tuple(after[:1] if first == 0 else after)
            if matched and not over and first is None:
                raise ValueError("a rule must end in a repeated character class: " + pattern)
            if key not in numbers:
                numbers[key] = len(order)
                order.append(key)
            row.append(numbers[key])
            ended.append(over)
        table.append(row)
        ends.append(ended)
    return table, ends


class Scanner:
    """One minimal automaton over bytes for a set of rules."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        sets = {bytes_ for r in rules for bytes_, _ in _Steps(r.pattern).reads.values()}
        signature = [tuple(b in s for s in sorted(sets, key=sorted)) for b in range(256)]
        classes = {s: k for k, s in enumerate(dict.fromkeys(signature))}
        byte_class = np.array([classes[s] for s in signature])
        members = [signature.index(s) for s in classes]
        parts = [_rule_table(r.pattern, members) for r in rules]

        # The product of the rules' automata, with the rules whose match ends on each transition.
        numbers, order, table, events = {(0,) * len(rules): 0}, [(0,) * len(rules)], [], []
        for state in order:
            row, ended = [], []
            for c in range(len(members)):
                key = tuple(t[s][c] for (t, _), s in zip(parts, state))
                if key not in numbers:
                    numbers[key] = len(order)
                    order.append(key)
                row.append(numbers[key])
                ended.append(sum(e[s][c] << k for k, ((_, e), s) in enumerate(zip(parts, state))))
            table.append(row)
            events.append(ended)
        moves, ends = self._minimal(np.array(table), np.array(events))
        self.states = len(moves)
        # One list per state; a transition that ends a match leads to a list of its own that names the rules.
        rows = [[None] * 256 for _ in range(self.states)]
        for state, row in enumerate(rows):
            for byte in range(256):
                to, ended = rows[moves[state, byte_class[byte]]], int(ends[state, byte_class[byte]])
                row[byte] = (to, ended) if ended else to
        self._start = rows[0]
        self._whole = [re.compile(r.pattern.encode()) for r in rules]
        self._backward = [_Steps(r.pattern, backward=True) for r in rules]

    @staticmethod
    def _minimal(table: np.ndarray, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges states that no text can tell apart: blocks are split until their moves agree."""
        block = np.unique(events, axis=0, return_inverse=True)[1].ravel()
        while True:
            finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)[1].ravel()
            if finer.max() == block.max():
                break
            block = finer
        first = np.unique(block, return_index=True)[1]
        rank = np.argsort(np.argsort(first))  # the start state's block comes first
        keep = np.sort(first)
        return rank[block][table[keep]], events[keep]

    def _ended(self, data: bytes) -> Iterator[tuple[int, int]]:
        """(rule, end) of every match, in one pass over the bytes."""
        row = self._start
        for at, byte in enumerate(data):
            row = row[byte]
            if row.__class__ is tuple:
                row, ended = row
                for k in range(len(self.rules)):
                    if ended >> k & 1:
                        yield k, at

    def scan(self, text: str | None) -> list[tuple[str, int, int]]:
        """(kind, start, end) of every secret in code points, by start and then in the order of the rules."""
        if not text:
            return []
        data = text.encode()
        found, last = [], [0] * len(self.rules)
        for k, end in self._ended(data + b"\xff"):  # a byte that no text holds ends the last match
            start = self._start_of(k, data, last[k], end)
            last[k] = end
            match = self._whole[k].fullmatch(data, start, end)
            span = end - match.start(match.re.groups)
            if span >= self.rules[k].min_length:
                found.append((start, k, end))
        if not text.isascii():
            at, before, points = 0, 0, {}
            for place in sorted({p for a, _, b in found for p in (a, b)}):
                before += len(data[at:place].decode())
                at, points[place] = place, before
            found = [(points[a], k, points[b]) for a, k, b in found]
        return [(self.rules[k].kind, a, b) for a, k, b in sorted(found)]

    def _start_of(self, k: int, data: bytes, after: int, end: int) -> int:
        """The first start from which the rule matches up to end: reads back until no start is left."""
        steps = self._backward[k]
        open_states, start = steps.settle([steps.start]), end
        for at in range(end - 1, after - 1, -1):
            byte = data[at]
            open_states = steps.settle([steps.reads[s][1] for s in open_states if s != steps.end and byte in steps.reads[s][0]])
            if not open_states:
                break
            if steps.end in open_states:
                start = at
        return start


@functools.cache
def _scanner(rules: tuple[Rule, ...]) -> Scanner:
    """One scanner per worker process: it takes a second or two to build."""
    return Scanner(rules)


def scan(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Secrets in a text column as array<struct<kind, start, end>>; none in a null or empty text.

    Matches of a kind are leftmost and don't overlap; ends are exclusive, in code points.
    """

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _scanner(rules)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for texts in batches:
            rows = [[dict(zip(("kind", "start", "end"), s)) for s in scanner.scan(t.as_py())] for t in texts]
            yield pa.array(rows, kind)

    return secrets(text)
