"""Splitting connected members into parts of limited size that share as little as possible across parts."""

from __future__ import annotations

import numpy as np


class Partition:
    """Parts of members 0 to n - 1, improved by label propagation within a size limit.

    `sets` lists which members occur together and `weights` how often. Every member starts as a part of its
    own. In turn, each moves to the part with room that it shares most with, if that is more than it shares
    with its own; parts that fit into one are then joined, the most connected first. Both repeat until nothing
    changes. A move lowers what is shared across parts and joining parts never raises it, so this ends.
    """

    def __init__(self, n: int, sets: list[np.ndarray], weights: np.ndarray, most: int):
        self.part, self.size, self.most = np.arange(n), np.ones(n, np.int64), most
        of_member = [[] for _ in range(n)]
        for number, members in enumerate(sets):
            for member in members.tolist():
                of_member[member].append(number)
        self.met = [np.concatenate([sets[s] for s in own]) if own else np.zeros(0, np.int64) for own in of_member]
        self.times = [np.repeat(weights[own], [len(sets[s]) for s in own]) if own else np.zeros(0) for own in of_member]
        while self.move_members() | self.join_parts():
            pass

    def shared_with_parts(self, member: int) -> np.ndarray:
        """What a member shares with the others of every part."""
        others = self.met[member] != member
        return np.bincount(self.part[self.met[member][others]], self.times[member][others], len(self.size))

    def move_members(self) -> bool:
        """Move members until no single move to a part with room lowers what is shared across parts."""
        changed, again = False, True
        while again:
            again = False
            for member in range(len(self.part)):
                shared, own = self.shared_with_parts(member), self.part[member]
                best = int(np.argmax(np.where(self.size < self.most, shared, -1)))
                if self.size[best] < self.most and shared[best] > shared[own]:
                    self.size[own] -= 1
                    self.size[best] += 1
                    self.part[member] = best
                    changed = again = True
        return changed

    def join_parts(self) -> bool:
        """Join parts while any two fit into one."""
        used = np.flatnonzero(self.size)
        place = np.full(len(self.size), -1)
        place[used] = np.arange(len(used))
        size, shared = self.size[used], np.zeros((len(used), len(used)))
        for member in range(len(self.part)):
            shared[place[self.part[member]]] += self.shared_with_parts(member)[used]
        into, changed = np.arange(len(used)), False
        while True:
            fits = (size[:, None] + size <= self.most) & (size[:, None] > 0) & (size > 0)
            np.fill_diagonal(fits, False)
            if not fits.any():
                break
            a, b = np.unravel_index(np.argmax(np.where(fits, shared, -1)), fits.shape)
            shared[a] += shared[b]
            shared[:, a] += shared[:, b]
            size[a], size[b] = size[a] + size[b], 0
            into[into == b] = a
            changed = True
        self.part = used[into[place[self.part]]]
        self.size = np.bincount(self.part, minlength=len(self.size))
        return changed
