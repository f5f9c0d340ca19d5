"""SentencePiece encoding and decoding with the N best segmentations.

A text is cut into words, each with the spaces before it; no piece of the
vocabulary crosses these places, so a best segmentation of the text consists of
best segmentations of its words.  The pieces that fit into a word form a
lattice.  Forward Viterbi scores give every node the best score from the word's
start.  They are the exact remaining score for an A* search that starts at the
end, so the search meets the segmentations of a text in order of their scores.

The N best of a text differ from the best one in at most N - 1 words, and these
are the words whose second best segmentation loses least; only their lattices
are searched.  The loss of every word comes from forward and backward scores,
computed for all new words of a batch at once.

Scores are log probabilities, rounded to multiples of :data:`SCORE_STEP`: their sums
are exact, so segmentations of equal score tie however long the word is.  A BPE vocabulary has merge ranks instead; its
pieces get the probabilities that Zipf's law gives to their ranks.  Characters
outside the vocabulary become byte pieces, so decoding returns the exact text.

A null text gives null ids and an empty one no ids.  Rows are encoded one by
one, so repeated rows get equal results.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, StructField, StructType

from feeledger.llm.common import Numbered, documents as read_documents, find, gathered, lists, runs
from feeledger.llm.tokens import read_file

MODEL_FILE = "piece_bpe_32k.model"
N_BEST = 4
SCORE_STEP = 2.0**-20
#: A character outside the vocabulary scores so much less than the rarest piece.
UNKNOWN_PENALTY = 10.0
SPACE, MARK = "▁", 0x2581
#: Stands for the character of the space mark itself, which has no piece.
LITERAL_MARK = 0x110000
WORD = re.compile(r" +[^ ]*|[^ ]+")
#: Words whose segmentation a worker remembers.
REMEMBERED = 400_000

ENCODED = StructType([
    StructField("ids", ArrayType(IntegerType())), StructField("score", DoubleType()),
    StructField("others", ArrayType(StructType([StructField("score", DoubleType()), StructField("changes", ArrayType(StructType([
        StructField("start", IntegerType()), StructField("removed", IntegerType()), StructField("ids", ArrayType(IntegerType()))])))]))),
    StructField("exact", BooleanType())])


class Vocabulary:
    """Pieces with their scores, as a trie over code points."""

    def __init__(self, pieces: list[str], scores: list[float], first_byte: int | None, unknown: int):
        """``pieces`` that are empty are not matched; ``first_byte`` is the id
        of the piece for byte 0, if bytes have pieces."""
        self.first_byte, self.unknown_id = first_byte, unknown
        self.scores = np.rint(np.array(scores, np.float64) / SCORE_STEP) * SCORE_STEP
        self.unknown_score = min((s for p, s in zip(pieces, self.scores.tolist()) if p), default=0.0) - UNKNOWN_PENALTY
        self.ids = {piece: k for k, piece in enumerate(pieces) if piece}
        self.longest = max(map(len, self.ids), default=1)
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("pieces that cross words are not supported")
        nodes = Numbered({"": 0})
        for piece in self.ids:
            for end in range(1, len(piece) + 1):
                nodes[piece[:end]]
        moves = sorted((nodes[text[:-1]] << 21 | ord(text[-1]), node) for text, node in nodes.items() if text)
        self.moves = np.array([move for move, _ in moves], np.int64)
        self.reached = np.array([node for _, node in moves], np.int64)
        self.piece_at = np.full(len(nodes), -1)
        for piece, k in self.ids.items():
            self.piece_at[nodes[piece]] = k
        self.surface = [piece.replace(SPACE, " ").encode() for piece in pieces]
        if first_byte is not None:
            self.surface[first_byte:first_byte + 256] = [bytes([b]) for b in range(256)]

    @classmethod
    def load(cls, model: bytes) -> Vocabulary:
        """The vocabulary of a model file."""
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        count = own.get_piece_size()
        pieces = ["" if own.is_control(k) or own.is_unknown(k) or own.is_byte(k) or own.is_unused(k) else own.id_to_piece(k) for k in range(count)]
        scores = [own.get_score(k) for k in range(count)]
        normal = [s for p, s in zip(pieces, scores) if p]
        if normal and min(normal) <= -len(normal) / 2:  # ranks, not log probabilities
            total = math.log(math.log(count) + 0.5772)
            ranks = np.cumsum([bool(p) for p in pieces])
            scores = [-math.log(rank + 1) - total for rank in ranks.tolist()]
        first = next((k for k in range(count) if own.is_byte(k)), None)
        return cls(pieces, scores, first, own.unk_id())

    def fallback(self, char: int) -> list[int]:
        """Ids of a character that has no piece."""
        text = SPACE if char == LITERAL_MARK else " " if char == MARK else chr(char)
        return [self.unknown_id] if self.first_byte is None else [self.first_byte + b for b in text.encode("utf-8", "replace")]

    def decode(self, ids) -> str:
        """The text of ids; the space before the first word is left out."""
        return b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary.load(model)


def codes(word: str) -> np.ndarray:
    chars = np.frombuffer(word.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    return np.where(chars == MARK, LITERAL_MARK, np.where(chars == 32, MARK, chars))


class Lattice:
    """The pieces that fit into each of several words, laid end to end.  Node i
    stands before character i; each word has a last node after its characters."""

    def __init__(self, vocab: Vocabulary, words: list[str]):
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.ends = np.cumsum(self.sizes + 1) - 1
        self.begins = self.ends - self.sizes
        self.chars = np.full(int(self.ends[-1]) + 1, -1)
        self.chars[gathered(self.begins, self.sizes)] = codes("".join(words))
        places = np.flatnonzero(self.chars >= 0)
        first, last, piece = [], [], []
        start, node = places, np.zeros(len(places), np.int64)
        single = np.zeros(len(self.chars), bool)
        for depth in range(vocab.longest):
            char = self.chars[start + depth]
            at, there = find(vocab.moves, node << 21 | np.maximum(char, 0))
            there &= char >= 0
            start, node = start[there], vocab.reached[at[there]]
            whole = vocab.piece_at[node] >= 0
            first.append(start[whole])
            last.append(start[whole] + depth + 1)
            piece.append(vocab.piece_at[node[whole]])
            if not depth:
                single[start[whole]] = True
            if not len(start):
                break
        alone = places[~single[places]]
        self.first, self.last = np.concatenate([*first, alone]), np.concatenate([*last, alone + 1])
        self.piece = np.concatenate([*piece, np.full(len(alone), -1)])
        self.score = np.where(self.piece >= 0, vocab.scores[self.piece], vocab.unknown_score)
        self.inside = np.arange(len(self.chars)) - np.repeat(self.begins, self.sizes + 1)

    def _sweep(self, source: np.ndarray, target: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best scores at the nodes when edges lead from source to target, and
        the edge by which each node is reached best (of equals the longest)."""
        best, via = np.zeros(len(self.chars)), np.full(len(self.chars), -1)
        order = np.argsort((levels[target] * len(best) + target) * 64 + np.minimum(self.last - self.first, 63))
        starts, lengths = runs(levels[target][order])
        for start, length in zip(starts.tolist(), lengths.tolist()):
            edges = order[start:start + length]
            value = best[source[edges]] + self.score[edges]
            groups, sizes = runs(target[edges])
            top = np.maximum.reduceat(value, groups)
            best[target[edges[groups]]] = top
            won = edges[value == np.repeat(top, sizes)]
            via[target[won]] = won
        return best, via

    def solve(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Edges of the best segmentation of each word in order, their number
        per word, its score, and what the second best loses."""
        forward, via = self._sweep(self.first, self.last, self.inside)
        size = np.repeat(self.sizes, self.sizes + 1)
        backward, _ = self._sweep(self.last, self.first, size - self.inside)
        chosen, at = np.zeros(len(self.first), bool), self.ends
        while len(at := at[self.inside[at] > 0]):
            chosen[via[at]] = True
            at = self.first[via[at]]
        word_of = np.repeat(np.arange(len(self.sizes)), self.sizes + 1)
        through = forward[self.first] + self.score + backward[self.last]
        second = np.full(len(self.sizes), -np.inf)
        np.maximum.at(second, word_of[self.first[~chosen]], through[~chosen])
        path = np.flatnonzero(chosen)
        path = path[np.argsort(self.first[path], kind="stable")]
        return path, np.bincount(word_of[self.first[path]], minlength=len(self.sizes)), forward[self.ends], forward[self.ends] - second


@lru_cache(maxsize=50_000)
def search(vocab: Vocabulary, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
    """Score and ids of the ``n`` best segmentations of a word.  Forward scores
    guide a search from the word's end (A*)."""
    chars = codes(word).tolist()
    text = "".join(SPACE if c == MARK else "\0" if c == LITERAL_MARK else chr(c) for c in chars)
    edges, best = [[]], [0.0]
    for end in range(1, len(text) + 1):
        into = []
        for start in range(max(0, end - vocab.longest), end):
            k = vocab.ids.get(text[start:end])
            if k is not None:
                into.append((start, float(vocab.scores[k]), (k,)))
        if text[end - 1] not in vocab.ids:
            into.append((end - 1, vocab.unknown_score, tuple(vocab.fallback(chars[end - 1]))))
        edges.append(into)
        best.append(max(best[start] + score for start, score, _ in into))
    # Of equal scores the path nearest to the start goes first: the repetitive
    # text of a long word has countless segmentations with the same score.
    found, order, open_paths = [], 0, [(-best[-1], len(text), 0, 0.0, None)]
    while open_paths and len(found) < n:
        _, node, _, done, path = heapq.heappop(open_paths)
        if not node:
            ids = []
            while path:
                piece, path = path
                ids += piece
            found.append((done, tuple(ids)))
            continue
        for start, score, piece in edges[node]:
            order += 1
            heapq.heappush(open_paths, (-(done + score + best[start]), start, order, done + score, (piece, path)))
    return found


def search_all(vocab: Vocabulary, words: list[str], n: int) -> list[tuple[float, tuple[tuple[int, ...], ...]]]:
    """The ``n`` best segmentations of several words together: the score and
    the ids of each word.  No word needs more than its own ``n`` best."""
    found = [(0.0, ())]
    for word in words:
        found = heapq.nsmallest(n, ((total + score, (*split, ids)) for total, split in found for score, ids in search(vocab, word, n)),
                                key=lambda one: -one[0])
    return found


class Encoder:
    """Encodes batches of texts and remembers the words it has seen."""

    def __init__(self, vocab: Vocabulary, n_best: int = N_BEST):
        self.vocab, self.n_best = vocab, n_best
        self.forget()

    def forget(self) -> None:
        self.numbers = Numbered()
        self.ids, self.starts, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.scores, self.losses = np.zeros(0), np.zeros(0)

    def learn(self, words: list[str]) -> None:
        """Segment new words, all at once."""
        lattice = Lattice(self.vocab, words)
        path, pieces, scores, losses = lattice.solve()
        ids = lattice.piece[path]
        plain = np.ones(len(ids), np.int64)
        if len(unknown := np.flatnonzero(ids < 0)):
            spelled = [self.vocab.fallback(char) for char in lattice.chars[lattice.first[path[unknown]]].tolist()]
            plain[unknown] = list(map(len, spelled))
            word_of = np.repeat(np.arange(len(words)), pieces)
            filled = np.repeat(ids, plain)
            filled[filled < 0] = np.concatenate(spelled)
            ids, pieces = filled, np.bincount(word_of, weights=plain, minlength=len(words)).astype(np.int64)
        self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(pieces) - pieces))
        self.counts = np.concatenate((self.counts, pieces))
        self.ids = np.concatenate((self.ids, ids.astype(np.int32)))
        self.scores, self.losses = np.concatenate((self.scores, scores)), np.concatenate((self.losses, losses))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[dict]]]:
        """Flat ids, their number per text, scores, and the other segmentations
        of each text as changes of the best one."""
        if len(self.numbers) > REMEMBERED:
            self.forget()
        split = [WORD.findall(" " + text) if text else [] for text in texts]
        parts = [np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)) for words in split]
        if len(self.numbers) > len(self.counts):
            self.learn(list(self.numbers)[len(self.counts):])
        words = np.concatenate(parts) if parts else np.zeros(0, np.int64)
        owner = np.repeat(np.arange(len(parts)), list(map(len, parts)))
        counts = np.bincount(owner, weights=self.counts[words], minlength=len(parts)).astype(np.int64)
        scores = np.bincount(owner, weights=self.scores[words], minlength=len(parts))
        others = [self.alternatives(own, numbers, score) for own, numbers, score in zip(split, parts, scores.tolist())]
        return self.ids[gathered(self.starts[words], self.counts[words])], counts, scores, others

    def alternatives(self, words: list[str], numbers: np.ndarray, score: float) -> list[dict]:
        if self.n_best < 2 or not words:
            return []
        losses, most = self.losses[numbers], self.n_best - 1
        places = np.argsort(losses, kind="stable")[:most] if len(losses) <= 64 else np.argpartition(losses, most)[:most]
        places = np.sort(places)
        found = search_all(self.vocab, [words[k] for k in places.tolist()], self.n_best)
        before = np.concatenate(([0], np.cumsum(self.counts[numbers])))
        result = []
        for total, split in found[1:]:
            changes = [{"start": int(before[place]), "removed": int(before[place + 1] - before[place]), "ids": list(ids)}
                       for place, ids, usual in zip(places.tolist(), split, found[0][1]) if ids != usual]
            result.append({"score": score + total - found[0][0], "changes": changes})
        return result


@lru_cache(maxsize=2)
def encoder_of(model: bytes, n_best: int) -> Encoder:
    """An encoder that later tasks of the same worker go on using."""
    return Encoder(vocabulary(model), n_best)


def encode_texts(docs: DataFrame, model: bytes, n_best: int = N_BEST) -> DataFrame:
    """``docs`` with the columns ``ids`` and ``score`` of the best segmentation,
    ``others`` (the next ones: score, and the stretches of ids to replace) and
    ``exact`` (decoding the ids gives the text back).  Columns of ``docs`` with
    these names are replaced."""
    docs = docs.drop(*ENCODED.names)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType([*docs.schema.fields, *ENCODED.fields])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value, n_best)
        others_type = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(pa.struct([("start", pa.int32()), ("removed", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                given = part.column(part.schema.get_field_index("text")).to_pylist()
                texts = [text or "" for text in given]
                ids, counts, scores, others = encoder.encode(texts)
                edges = np.concatenate(([0], np.cumsum(counts))).tolist()
                exact = [encoder.vocab.decode(ids[a:b].tolist()) == text for a, b, text in zip(edges, edges[1:], texts)]
                column = lists(counts, ids, pa.int32())
                null = pa.array([text is None for text in given])
                hidden = lambda values: pa.compute.if_else(null, pa.scalar(None, values.type), values)
                yield pa.RecordBatch.from_arrays([*part.columns, hidden(column), hidden(pa.array(scores)), hidden(pa.array(others, others_type)), hidden(pa.array(exact))],
                                                 schema.names)

    return docs.mapInArrow(encoded, schema)


def encoded_documents(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """The corpus as piece ids, each text with its four best segmentations."""
    return encode_texts(read_documents(spark, tables_dir).select("doc_id", "text"), read_file(MODEL_FILE, model)).drop("text")
