"""A bounded memory of results per word, kept by a worker process across batches."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable


class WordCache:
    """Results of ``solve`` per word, at most about twice ``limit`` of them.

    When the newer half is full it becomes the older half; words met again move
    back.  Nothing but time is lost when a word is forgotten.
    """

    def __init__(self, solve: Callable[[list], dict], limit: int = 200_000):
        self.solve, self.limit = solve, limit
        self.new: dict = {}
        self.old: dict = {}

    def all_of(self, words: Iterable[Hashable]) -> dict:
        """A dictionary that holds the result of each of ``words``, and of others."""
        if len(self.new) > self.limit:
            self.new, self.old = {}, self.new
        missing = set(words).difference(self.new)
        known = {w: self.old[w] for w in missing if w in self.old}
        self.new.update(known)
        self.new.update(self.solve(list(missing.difference(known))))
        return self.new

    def joined(self, texts: Iterable[Iterable[list]], at_once: int = 200_000) -> list[bytes]:
        """The results of each text's words in order, joined; a text comes as lists of its words.

        Words are looked up for about ``at_once`` of them together, over the ends of texts.
        """
        out: list[list[bytes]] = []
        waiting, size = [], 0

        def settle() -> None:
            known = self.all_of(set().union(*(words for _, words in waiting)))
            for i, words in waiting:
                out[i].append(b"".join(map(known.__getitem__, words)))
            waiting.clear()

        for i, pieces in enumerate(texts):
            out.append([])
            for words in pieces:
                waiting.append((i, words))
                size += len(words)
                if size >= at_once:
                    settle()
                    size = 0
        settle()
        return [b"".join(parts) for parts in out]
