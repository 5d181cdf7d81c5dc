"""One deterministic automaton for many search rules, read over the bytes of a text once.

Each rule's pattern becomes a nondeterministic automaton. Subset construction turns the search for
one rule into states, the rules' searches run side by side as joint states, and minimisation
merges joint states that nothing can tell apart. What remains is one array of transitions.

A pattern holds literal characters, ``.``, ``[...]`` classes, ``\\s``, groups, ``|``, ``?``, ``*``, ``+``,
``{m}`` and ``{m,}``. It works on bytes: only ASCII may be written, and a negated class takes
every byte of a character beyond ASCII.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SPACES = frozenset(b" \t\n\r\f\v")
ESCAPES = {"s": SPACES, "n": frozenset(b"\n"), "t": frozenset(b"\t")}


@dataclass(frozen=True)
class Rule:
    """A kind of match. The last repeated part of ``pattern`` must take at least ``least_tail`` characters.

    A match with a shorter tail is dropped, but no other match of the rule begins inside it.
    """

    kind: str
    pattern: str
    least_tail: int = 1


class Pattern:
    """A nondeterministic automaton built from a pattern. State 0 is where a match is complete."""

    def __init__(self, pattern: str):
        self.pattern, self.at = pattern, 0
        self.moves: list[tuple[frozenset[int], int]] = [(frozenset(), 0)]
        self.skips: list[list[int]] = [[]]
        # The pattern is read from its front, so each part is told later where to go on.
        first, last = self._alternatives()
        if self.at < len(pattern):
            raise ValueError(f"unexpected {pattern[self.at]!r} in {pattern!r}")
        self.skips[last].append(0)
        self.start = self._closed([first])

    def _state(self, chars: frozenset[int] = frozenset(), to: int = 0) -> int:
        self.moves.append((chars, to))
        self.skips.append([])
        return len(self.moves) - 1

    def _peek(self) -> str:
        return self.pattern[self.at : self.at + 1]

    def _take(self) -> str:
        self.at += 1
        return self.pattern[self.at - 1]

    def _alternatives(self) -> tuple[int, int]:
        first, last = self._state(), self._state()
        while True:
            begin = end = self._state()
            while self._peek() not in ("", "|", ")"):
                a, b = self._repeated()
                self.skips[end].append(a)
                end = b
            self.skips[first].append(begin)
            self.skips[end].append(last)
            if self._peek() != "|":
                return first, last
            self._take()

    def _repeated(self) -> tuple[int, int]:
        begin = self.at
        first, last = self._part()
        end, sign = self.at, self._peek()
        if sign and sign in "?*+":
            self._take()
            least, more = int(sign == "+"), sign != "?"
        elif sign == "{":
            least, comma, _ = self.pattern[end + 1 : self.pattern.index("}", end)].partition(",")
            after, least, more = self.pattern.index("}", end) + 1, int(least), bool(comma)
            for _ in range(least - 1):  # the part is read once more for every copy
                self.at = begin
                a, b = self._part()
                self.skips[last].append(a)
                loop, last = a, b
            self.at = after
            if more:
                self.skips[last].append(loop if least > 1 else first)
            return first, last
        else:
            return first, last
        enter, leave = self._state(), self._state()
        self.skips[enter].append(first)
        self.skips[last].append(leave)
        if more:
            self.skips[last].append(first)
        if not least:
            self.skips[enter].append(leave)
        return enter, leave

    def _part(self) -> tuple[int, int]:
        if self._peek() == "(":
            self._take()
            inner = self._alternatives()
            if self._peek() != ")":
                raise ValueError(f"no closing bracket in {self.pattern!r}")
            self._take()
            return inner
        read = {"[": self._class, ".": self._any}.get(self._peek(), self._character)
        chars = read()
        last = self._state()
        return self._state(chars, last), last

    def _character(self) -> frozenset[int]:
        char = self._take()
        if char != "\\":
            return frozenset(char.encode("ascii"))
        char = self._take()
        return ESCAPES.get(char) or frozenset(char.encode("ascii"))

    def _any(self) -> frozenset[int]:
        self._take()
        return frozenset(range(256)) - ESCAPES["n"]

    def _class(self) -> frozenset[int]:
        self._take()
        negated, chars = self._peek() == "^", set()
        if negated:
            self._take()
        while self._peek() != "]":
            low = self._character()
            if self._peek() == "-" and self.pattern[self.at + 1] != "]":
                self._take()
                chars.update(range(min(low), max(self._character()) + 1))
            else:
                chars |= low
        self._take()
        return frozenset(range(256)) - chars if negated else frozenset(chars)

    def _closed(self, states) -> frozenset[int]:
        found, left = set(states), list(states)
        while left:
            new = set(self.skips[left.pop()]) - found
            found |= new
            left += new
        return frozenset(state for state in found if state == 0 or self.moves[state][0])

    def after(self, states: frozenset[int], byte: int) -> frozenset[int]:
        return self._closed([to for chars, to in map(self.moves.__getitem__, states) if byte in chars])

    def reversed(self) -> Pattern:
        """The same pattern read from its end, without its skips."""
        other = object.__new__(Pattern)
        other.pattern, other.moves, other.skips = self.pattern, [(frozenset(), 0)], [[]]
        ends = [other._state() for _ in self.moves]  # one state before each state of this pattern
        for state, (chars, to) in enumerate(self.moves):
            for reached in self._closed([to]) if chars else ():
                other.skips[ends[reached]].append(other._state(chars, ends[state]))
        for state in self.start:
            other.skips[ends[state]].append(0)
        other.start = other._closed([ends[0]])
        return other


def byte_classes(patterns: list[Pattern]) -> np.ndarray:
    """For each byte the number of its class; the patterns treat the bytes of a class alike."""
    sets = sorted({tuple(sorted(chars)) for pattern in patterns for chars, _ in pattern.moves if chars})
    table = np.zeros((256, len(sets)), bool)
    for k, chars in enumerate(sets):
        table[list(chars), k] = True
    return np.unique(table, axis=0, return_inverse=True)[1].reshape(-1)


def search_states(pattern: Pattern, bytes_of_class: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Transitions of the search for one pattern, and which states complete a match.

    A state keeps the open matches apart by where they began, the earliest first; a later one is
    dropped where an earlier one is equally far. The first complete match ends all others and
    grows while it can. Then the search begins anew with the byte that did not fit.
    """
    idle = ((), False)
    number, order, rows = {idle: 0}, [idle], []
    for groups, complete in order:  # grows while it is read
        row = []
        for byte in bytes_of_class:
            grown = pattern.after(groups[0], byte) if complete else frozenset()
            if complete and grown:
                if 0 not in grown:
                    raise ValueError(f"a complete match of {pattern.pattern!r} may only grow character by character")
                state = (grown,), True
            else:
                seen, open_groups = frozenset(), []
                for group in (*(() if complete else groups), pattern.start):
                    reached = pattern.after(group, byte)
                    if reached - seen:
                        open_groups.append(reached - seen)
                    seen |= reached
                done = [0 in group for group in open_groups]
                if any(done) and not done[0]:
                    raise ValueError(f"a match of {pattern.pattern!r} may end inside an earlier one")
                state = (open_groups[0],) if any(done) else tuple(open_groups), any(done)
            if state not in number:
                number[state] = len(order)
                order.append(state)
            row.append(number[state])
        rows.append(row)
    return np.array(rows), np.array([complete for _, complete in order])


def joint_states(searches: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The states that several searches reach together: transitions, and a bit per complete search."""
    sizes = [len(moves) for moves, _ in searches]
    weights = np.cumprod([1, *sizes[:-1]], dtype=np.int64)
    known, rows, new = np.zeros(1, np.int64), [], np.zeros(1, np.int64)
    while len(new):
        after = sum(weight * moves[new // weight % size] for (moves, _), weight, size in zip(searches, weights, sizes, strict=True))
        rows.append(after)
        new = np.setdiff1d(after, known)
        known = np.concatenate([known, new])
    by_code = np.argsort(known)
    transitions = by_code[np.searchsorted(known, np.concatenate(rows), sorter=by_code)]
    complete = sum(done[known // weight % size].astype(np.int64) << k for k, ((_, done), weight, size) in enumerate(zip(searches, weights, sizes, strict=True)))
    return transitions, complete


def minimised(transitions: np.ndarray, complete: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest automaton that reports the same; its state 0 is the first one of the given automaton.

    States are split by what they report, then by where their transitions lead, until no class splits.
    """
    group, count = np.unique(complete, return_inverse=True)[1], 0
    while count < group.max() + 1:
        count = group.max() + 1
        group = np.unique(np.column_stack([group, group[transitions]]), axis=0, return_inverse=True)[1].reshape(-1)
    group = (group - group[0]) % count
    first = np.unique(group, return_index=True)[1]
    return group[transitions[first]], complete[first]


class Scanner:
    """Finds the matches of all rules in one pass over a text."""

    def __init__(self, rules: list[Rule]):
        patterns = [Pattern(rule.pattern) for rule in rules]
        for rule, pattern in zip(rules, patterns, strict=True):
            if 0 in pattern.start or any(0 in pattern.after(pattern.start, byte) for byte in range(256)):
                raise ValueError(f"{rule.kind}: a match must have two characters or more")
        classes = byte_classes(patterns)
        bytes_of_class = np.unique(classes, return_index=True)[1].tolist()
        transitions, complete = minimised(*joint_states([search_states(pattern, bytes_of_class) for pattern in patterns]))
        self.rules, self.classes, self.width = rules, bytes(classes.tolist()), len(bytes_of_class)
        # States in which a match is complete come last, so one comparison finds them.
        order = np.argsort(complete != 0, kind="stable")
        place = np.argsort(order)
        self.moves = (place[transitions[order]] * self.width).reshape(-1).tolist()
        self.complete = complete[order].tolist()
        self.start, self.alarm = int(place[0]) * self.width, int((complete == 0).sum()) * self.width
        self.backwards = [pattern.reversed() for pattern in patterns]

    def _begin(self, rule: int, data: bytes, end: int, after: int) -> int:
        """Where the earliest match begins that ends at ``end`` and lies behind ``after``."""
        pattern, found = self.backwards[rule], end
        states, at = pattern.start, end
        while states and at > after:
            at -= 1
            states = pattern.after(states, data[at])
            if 0 in states:
                found = at
        return found

    def spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """Start, rule number and end of every match in ``data``, in this order; places count bytes."""
        moves, alarm, complete, width = self.moves, self.alarm, self.complete, self.width
        state, done, found = self.start, 0, []
        first_end, last_end = {}, dict.fromkeys(range(len(self.rules)), 0)
        for at, symbol in enumerate(data.translate(self.classes) + b"\0"):
            state = moves[state + symbol]
            if state >= alarm or done:
                now = complete[state // width] if at < len(data) else 0
                if now != done:
                    for rule in range(len(self.rules)):
                        bit = 1 << rule
                        if now & ~done & bit:
                            first_end[rule] = at + 1
                        elif done & ~now & bit:
                            begin = self._begin(rule, data, first_end[rule], last_end[rule])
                            last_end[rule] = at
                            if at - first_end[rule] + 1 >= self.rules[rule].least_tail:
                                found.append((begin, rule, at))
                    done = now
        return sorted(found)
