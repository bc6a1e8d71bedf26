"""Byte automata from regular expressions.

Expressions know literals, ``\\`` before a sign, classes such as ``[A-Za-z0-9_]``, groups,
``|``, ``?``, ``*``, ``+``, ``{n}`` and ``{n,}``. They are turned into deterministic automata by
subset construction and minimised; a row of 257 places then leads from a state by
each byte to the next row, and holds the rules that match there in its last place.
"""

from __future__ import annotations

import numpy as np

ANY = (1 << 256) - 1


class _Graph:
    """A nondeterministic automaton: per state its free moves and its moves by a set of bytes (a bit mask)."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.by: list[list[tuple[int, int]]] = []

    def state(self) -> int:
        self.free.append([])
        self.by.append([])
        return len(self.free) - 1

    def add(self, regex: str) -> tuple[int, int]:
        """Add an expression; its first and last state."""
        part, rest = self._choice(regex, 0)
        if rest != len(regex):
            raise ValueError(f"cannot read {regex!r} at {rest}")
        return part

    def _choice(self, regex: str, at: int) -> tuple[tuple[int, int], int]:
        first, last = self.state(), self.state()
        while True:
            begin = end = self.state()
            while at < len(regex) and regex[at] not in "|)":
                part, at = self._repeated(regex, at)
                self.free[end].append(part[0])
                end = part[1]
            self.free[first].append(begin)
            self.free[end].append(last)
            if at == len(regex) or regex[at] == ")":
                return (first, last), at
            at += 1

    def _repeated(self, regex: str, at: int) -> tuple[tuple[int, int], int]:
        part, after = self._single(regex, at)
        sign = regex[after] if after < len(regex) else ""
        if sign == "{":
            close = regex.index("}", after)
            count, comma, _ = regex[after + 1:close].partition(",")
            parts = [part] + [self._single(regex, at)[0] for _ in range(int(count) - 1 + bool(comma))]
            for a, b in zip(parts, parts[1:]):
                self.free[a[1]].append(b[0])
            if comma:  # the last copy may be left out or repeated
                self.free[parts[-1][0]].append(parts[-1][1])
                self.free[parts[-1][1]].append(parts[-1][0])
            return (parts[0][0], parts[-1][1]), close + 1
        if sign and sign in "?*+":
            first, last = self.state(), self.state()
            self.free[first].append(part[0])
            self.free[part[1]].append(last)
            if sign != "+":
                self.free[first].append(last)
            if sign != "?":
                self.free[part[1]].append(part[0])
            return (first, last), after + 1
        return part, after

    def _single(self, regex: str, at: int) -> tuple[tuple[int, int], int]:
        if regex[at] == "(":
            part, at = self._choice(regex, at + 1)
            return part, at + 1
        if regex[at] == "[":
            close = regex.index("]", at + 2)
            inside, mask, i = regex[at + 1:close], 0, 0
            while i < len(inside):
                ranged = inside[i + 1:i + 2] == "-" and i + 2 < len(inside)
                for byte in range(ord(inside[i]), ord(inside[i + 2] if ranged else inside[i]) + 1):
                    mask |= 1 << byte
                i += 3 if ranged else 1
            at = close
        else:
            at += regex[at] == "\\"
            mask = 1 << ord(regex[at])
        first, last = self.state(), self.state()
        self.by[first].append((mask, last))
        return (first, last), at + 1

    def reversed(self) -> _Graph:
        turned = _Graph()
        for _ in self.free:
            turned.state()
        for state, (free, by) in enumerate(zip(self.free, self.by, strict=True)):
            for to in free:
                turned.free[to].append(state)
            for mask, to in by:
                turned.by[to].append((mask, state))
        return turned


def _deterministic(graph: _Graph, starts: list[int], finals: dict[int, int], anywhere: bool) -> list:
    """The first row of the minimal automaton. finals: state to rule; anywhere: a match may begin at any byte."""
    # bytes that no move tells apart share a class
    masks = sorted({mask for by in graph.by for mask, _ in by})
    kinds: dict[tuple, int] = {}
    kind_of = [kinds.setdefault(tuple(m >> b & 1 for m in masks), len(kinds)) for b in range(256)]
    sample = [kind_of.index(k) for k in range(len(kinds))]

    def closed(states: set[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for to in graph.free[todo.pop()]:
                if to not in found:
                    found.add(to)
                    todo.append(to)
        return frozenset(s for s in found if graph.by[s] or s in finals)

    start = closed(set(starts))
    index, order, moves = {start: 0}, [start], []
    for subset in order:  # grows while it is read
        row = []
        for byte in sample:
            to = closed({t for s in subset for mask, t in graph.by[s] if mask >> byte & 1})
            to = to | start if anywhere else to
            if to not in index:
                index[to] = len(order)
                order.append(to)
            row.append(index[to])
        moves.append(row)
    steps = np.array(moves)
    rules = [tuple(sorted({finals[s] for s in subset if s in finals})) for subset in order]
    names = {r: i for i, r in enumerate(sorted(set(rules)))}
    group = np.array([names[r] for r in rules])
    while True:  # split groups until all their states move alike
        _, finer = np.unique(np.column_stack([group, group[steps]]), axis=0, return_inverse=True)
        finer = finer.reshape(-1)
        if finer.max() == group.max():
            break
        group = finer
    rows: list[list] = [[] for _ in range(group.max() + 1)]
    for state, g in enumerate(group):
        if not rows[g]:
            own = [rows[group[t]] for t in steps[state]]
            rows[g].extend([own[kind_of[b]] for b in range(256)])
            rows[g].append(rules[state])
    return rows[group[0]]


def search_automaton(regexes: list[str]) -> list:
    """For one pass over a text: after each byte, which expressions have a match that ends there."""
    graph = _Graph()
    parts = [graph.add(r) for r in regexes]
    return _deterministic(graph, [first for first, _ in parts], {last: i for i, (_, last) in enumerate(parts)}, True)


def match_automaton(regex: str, backwards: bool = False) -> list:
    """For matches that begin at a given place, or that end there if read backwards."""
    graph = _Graph()
    first, last = graph.add(regex)
    return _deterministic(graph.reversed(), [last], {first: 0}, False) if backwards else _deterministic(graph, [first], {last: 0}, False)


def longest(row: list, data: bytes, start: int, stop: int, step: int = 1) -> int | None:
    """Where the longest match from ``start`` ends, reading up to ``stop``."""
    found, dead = None, None
    for at in range(start, stop, step):
        row = row[data[at]]
        if row[256]:
            found = at + step
        elif all(to is row for to in row[:256]):
            dead = row
        if dead is row:
            break
    return found
