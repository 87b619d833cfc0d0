"""The cheapest edits that give a conversation legal roles, as a text of edit letters.

A conversation is legal if an optional system turn is followed by pairs of a user and an
assistant turn; one without turns is legal too.  Edits are written as K (keep the turn),
R (give it the role that is due), D (delete it) and I (insert an empty turn of the role
that is due).  Of equally cheap edits the text that sorts first wins.

Method: a persistent dynamic program.  After each turn there are four states, by the role
that came last.  The edits that lead to a state are a linked list of nodes, so states share
their common beginnings.  Each node has ancestors at distances of powers of two and a
rolling hash of its whole text.  On a tie, a binary search over the ancestors finds the
longest common prefix of two texts, and the letters after it decide.  Prefixes that only
their hashes call equal are compared letter by letter.

Two equally cheap texts for the same turns never extend one another, since what one had
more would be insertions, which cost.  So the first difference settles every tie for good.
"""

from __future__ import annotations

from collections.abc import Iterable

RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
MODULUS, BASE = (1 << 61) - 1, 1_000_003
# States: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
# The role that is due in each state, as the state it leads to.
DUE = (USER, USER, ASSISTANT, USER)
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}


class EditAudit:
    """Takes a conversation's turns one after the other and gives its cheapest edits."""

    def __init__(self) -> None:
        self.letters, self.depths, self.hashes, self.above = [""], [0], [0], [[0]]
        self.best: dict[int, tuple[int, int]] = {START: (0, 0)}  # state: cost and node

    def _node(self, parent: int, letter: str) -> int:
        """The parent's text with one more letter."""
        above, level = [parent], 0
        while level < len(self.above[above[level]]) and above[level]:
            above.append(self.above[above[level]][level])
            level += 1
        self.letters.append(letter)
        self.depths.append(self.depths[parent] + 1)
        self.hashes.append((self.hashes[parent] * BASE + ord(letter)) % MODULUS)
        self.above.append(above)
        return len(self.letters) - 1

    def _ancestor(self, node: int, depth: int) -> int:
        while (left := self.depths[node] - depth) > 0:
            node = self.above[node][min(left.bit_length(), len(self.above[node])) - 1]
        return node

    def _same(self, one: int, other: int) -> bool:
        """Whether two nodes of equal depth spell the same text."""
        while one != other:
            if self.letters[one] != self.letters[other]:
                return False
            one, other = self.above[one][0], self.above[other][0]
        return True

    def _first(self, one: int, other: int) -> int:
        """The node whose text sorts first."""
        depth = min(self.depths[one], self.depths[other])
        a, b = self._ancestor(one, depth), self._ancestor(other, depth)
        if self.hashes[a] == self.hashes[b]:  # one text begins with the other, or the hashes collide
            return min((one, other), key=self.text) if not self._same(a, b) else min(one, other, key=self.depths.__getitem__)
        for level in reversed(range(depth.bit_length())):
            if level < min(len(self.above[a]), len(self.above[b])):
                up = self.above[a][level], self.above[b][level]
                if self.hashes[up[0]] != self.hashes[up[1]]:
                    a, b = up
        if not self._same(self.above[a][0], self.above[b][0]):
            return min((one, other), key=self.text)
        return one if self.letters[a] < self.letters[b] else other

    def text(self, node: int) -> str:
        """The letters from the first edit to this node."""
        letters = []
        while node:
            letters.append(self.letters[node])
            node = self.above[node][0]
        return "".join(reversed(letters))

    def _offer(self, best: dict[int, tuple[int, int]], state: int, cost: int, parent: int, letter: str) -> None:
        if state in best and cost > best[state][0]:
            return
        node = self._node(parent, letter)
        if state in best and cost == best[state][0]:
            node = self._first(best[state][1], node)
        best[state] = cost, node

    def _insert(self) -> None:
        """Offer inserted turns; more than a pair of them in one place never pays."""
        for states in ((START, SYSTEM, ASSISTANT), (USER,)):
            for state in states:
                if state in self.best:
                    cost, node = self.best[state]
                    self._offer(self.best, DUE[state], cost + INSERT, node, "I")

    def add(self, role: str, must_go: bool, cut_off: bool) -> None:
        """Take the next turn: its role's first letter and what is wrong with its text."""
        self._insert()
        after: dict[int, tuple[int, int]] = {}
        for state, (cost, node) in self.best.items():
            self._offer(after, state, cost + DELETE, node, "D")
            if must_go:
                continue
            extra = CUT_OFF * cut_off
            fits = ROLES.get(role)
            if fits == DUE[state] or (fits == SYSTEM and state == START):
                self._offer(after, fits, cost + extra, node, "K")
            self._offer(after, DUE[state], cost + extra + RELABEL, node, "R")
        self.best = after

    def result(self) -> tuple[int, str]:
        """The cost of the cheapest edits, and their text."""
        self._insert()
        ends = [self.best[state] for state in (START, ASSISTANT) if state in self.best]
        cost = min(cost for cost, _ in ends)
        nodes = [node for c, node in ends if c == cost]
        return cost, self.text(nodes[0] if len(nodes) == 1 else self._first(*nodes))


def cheapest_edits(turns: Iterable[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and text of the cheapest edits for turns as :meth:`EditAudit.add` takes them."""
    audit = EditAudit()
    for turn in turns:
        audit.add(*turn)
    return audit.result()
