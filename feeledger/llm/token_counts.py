"""Token counts that follow edits without encoding whole texts again.

Each document keeps a segment tree.  Its leaves are stretches of about
:data:`LEAF_CHARS` characters, cut before a space between two word characters:
no pre-token ever crosses such a place, whatever stands elsewhere in the text,
so the counts of the leaves add up to the count of the text.  Inner nodes hold
the sums of their children; the root is the document's count.

An edit encodes the leaves that it touches, and a neighbour where the edit
changes the characters around a cut, then updates the sums above them.  A stretch
that has grown :data:`GROWN` times too long becomes several leaves; the others keep
their counts.

Null texts are empty and have no tokens.  Edits reach no further than the text;
null edits change nothing.  Every row has its own tree, repeated rows too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from feeledger.llm.tokens import encoding

LEAF_CHARS = 600
GROWN = 8
CUT = re.compile(r"(?<=\w) (?=\w)")

TREE = "chars array<int>, tokens array<int>"


def counted(text: str, count) -> list[tuple[int, int]]:
    """Characters and tokens of each stretch of a text."""
    found, start = [], 0
    while start < len(text):
        cut = CUT.search(text, start + LEAF_CHARS)
        end = cut.start() if cut else len(text)
        found.append((end - start, count(text[start:end])))
        start = end
    return found


class CountTree:
    """Characters and tokens of a text by stretches; node 1 is the root and
    node i has the children 2i and 2i + 1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens, self.leaves = chars, tokens, len(chars) // 2

    @classmethod
    def of(cls, text: str, count) -> CountTree:
        return cls.over(counted(text, count))

    @classmethod
    def over(cls, stretches: list[tuple[int, int]]) -> CountTree:
        """A tree over the characters and tokens of stretches."""
        leaves = 1 << max(len(stretches) - 1, 0).bit_length()
        chars, tokens = zip(*[(0, 0)] * leaves, *stretches, *[(0, 0)] * (leaves - len(stretches)))
        tree = cls(list(chars), list(tokens))
        for node in range(leaves - 1, 0, -1):
            tree.add_up(node)
        return tree

    def with_stretches(self, first: int, last: int, new: list[tuple[int, int]]) -> CountTree:
        """A tree with new stretches in the place of some leaves."""
        leaves = list(zip(self.chars, self.tokens))
        return self.over([leaf for leaf in leaves[self.leaves:first] if leaf[0]] + new + [leaf for leaf in leaves[last + 1:] if leaf[0]])

    def add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf begins."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if place >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def put(self, first: int, last: int, chars: int, tokens: int) -> None:
        """Let one leaf stand for the text of several neighbours."""
        for node in range(first, last + 1):
            self.chars[node], self.tokens[node] = (chars, tokens) if node == first else (0, 0)
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.add_up(node)


def edit(text: str, tree: CountTree, start: int, removed: int, inserted: str, count) -> tuple[str, CountTree, int]:
    """The text after one edit, its tree, and how many characters were encoded."""
    start = max(0, min(start, len(text)))
    end = max(start, min(start + removed, len(text)))
    new = text[:start] + inserted + text[end:]
    if not text:
        return new, CountTree.of(new, count), len(new)
    first, region = tree.leaf_at(max(start - 2, 0))
    last, last_start = tree.leaf_at(min(end, len(text) - 1))
    until = last_start + tree.chars[last]
    if end == until and until < len(text):  # the edit touches the cut after this leaf
        last, last_start = tree.leaf_at(until)
        until = last_start + tree.chars[last]
    touched = text[region:start] + inserted + text[end:until]
    if len(touched) > GROWN * LEAF_CHARS:
        return new, tree.with_stretches(first, last, counted(touched, count)), len(touched)
    tree.put(first, last, len(touched), count(touched))
    return new, tree, len(touched)


def count_with(ranks: bytes):
    encoder = encoding(ranks)
    return lambda text: len(encoder.encode_ordinary(text))


def build_trees(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``docs`` (doc_id, text, and any edits) with the segment tree of each
    text in the column ``tree``, to be stored beside the texts."""
    return _each(docs, ranks, False)


def apply_edits(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Each row's ``edits`` (start, removed, inserted) made in turn: the new
    text and tree, the counts before and after, and the characters encoded."""
    return _each(docs, ranks, True)


def _each(docs: DataFrame, ranks: bytes, editing: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = count_with(shared.value)
        for whole in batches:
            for start in range(0, len(whole), 512):
                batch = whole.iloc[start:start + 512].copy()
                texts = [text or "" for text in batch["text"]]
                if not editing:
                    built = [CountTree.of(text, count) for text in texts]
                    batch["tree"] = [{"chars": tree.chars, "tokens": tree.tokens} for tree in built]
                    yield batch
                    continue
                rows = []
                for text, tree, edits in zip(texts, batch["tree"], batch["edits"]):
                    tree = CountTree(list(map(int, tree["chars"])), list(map(int, tree["tokens"])))
                    before, encoded = tree.tokens[1], 0
                    for one in [] if edits is None else edits:
                        if one is not None and one["start"] is not None:
                            text, tree, size = edit(text, tree, one["start"], one["removed"] or 0, one["inserted"] or "", count)
                            encoded += size
                    rows.append((text, {"chars": tree.chars, "tokens": tree.tokens}, before, tree.tokens[1], encoded))
                result = pd.DataFrame(rows, columns=["text", "tree", "tokens_before", "tokens_after", "chars_encoded"])
                result.insert(0, "doc_id", batch["doc_id"].to_numpy())
                yield result

    kept = docs.select("doc_id", "text", *(["tree", "edits"] if editing else [c for c in ("edits",) if c in docs.columns]))
    if editing:
        return kept.mapInPandas(trees, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, text string, tree struct<chars: array<int>, tokens: array<int>>, "
                                       "tokens_before long, tokens_after long, chars_encoded long")
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in kept.schema)
    return kept.mapInPandas(trees, f"{schema}, tree struct<chars: array<int>, tokens: array<int>>")
