"""Token ids packed into rows of equal length for training.

Each text is encoded whole and closed by an end token.  Texts longer than a row
are cut into full rows and a rest, without losing a token.  The pieces of each
group are placed longest first, each into the row whose free space fits it best;
a segment tree over the free sizes finds that row in logarithmic time.

Each input partition packs its own texts, in groups of bounded size, so nothing
is shuffled and a lost task is repeated alone.  The rows of a group that stay
partly empty are few against the group.

Null and empty texts are one end token.  Repeated rows are packed each time.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from feeledger.llm.common import documents as read_documents, lists, stored
from feeledger.llm.tokens import RANK_FILE, encoding, read_file
from feeledger.session import new_work_dir

ROW_TOKENS = 2048
#: A group is packed when it holds so many tokens.
GROUP_TOKENS = 4_000_000

#: Arrays of a set of files, in the order in which they are published.
KINDS = ["pieces", "cu_seqlens", "resets", "doc_ids", "doc_known", "doc_offsets", "ids"]

PACKED = ("ids binary, n_tokens int, cu_seqlens array<int>, resets array<int>, doc_ids array<long>, doc_offsets array<int>")


class FreeSpace:
    """Rows by their free space; finds the smallest that is large enough."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = {}

    def add(self, free: int, row: int) -> None:
        self.rows.setdefault(free, []).append(row)
        node = self.leaves + free
        while node:
            self.count[node] += 1
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """The fullest row with at least ``size`` free, and that free space."""
        node = self.leaves + size
        while not self.count[node]:
            while node & 1:  # up until there is a part with more free space
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        free = node - self.leaves
        row = self.rows[free].pop()
        while node:
            self.count[node] -= 1
            node >>= 1
        return free, row


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The row of each piece, placed longest first."""
    space, rows, opened = FreeSpace(capacity), np.zeros(len(sizes), np.int64), 0
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        free, row = space.take(size) or (capacity, opened)
        opened += row == opened
        rows[piece] = row
        if free > size:
            space.add(free - size, row)
    return rows


def pack(ids: list[np.ndarray], doc_ids: list, row_tokens: int, pad: int) -> pa.RecordBatch:
    """Packed rows of a group of encoded texts."""
    owners = np.repeat(np.arange(len(ids)), [-(-len(x) // row_tokens) for x in ids])
    firsts = np.concatenate([np.arange(0, len(x), row_tokens) for x in ids])
    sizes = np.minimum(row_tokens, np.fromiter(map(len, ids), np.int64, len(ids))[owners] - firsts)
    rows = best_fit(sizes, row_tokens)
    order = np.argsort(rows, kind="stable")
    matrix, used, at = np.full((int(rows.max()) + 1, row_tokens), pad, np.uint16 if pad < 2**16 else np.uint32), [], []
    fill = 0
    for n, piece in enumerate(order.tolist()):
        row, size, first = rows[piece], sizes[piece], firsts[piece]
        fill = 0 if n == 0 or row != rows[order[n - 1]] else fill
        matrix[row, fill:fill + size] = ids[owners[piece]][first:first + size]
        at.append(fill)
        fill += size
        used.append(fill)
    pieces = np.bincount(rows, minlength=len(matrix))
    ends, at = np.array(used), np.array(at)
    last = np.cumsum(pieces) - 1
    edges = np.insert(ends, np.cumsum(pieces) - pieces, 0)
    documents = pa.array([doc_ids[k] for k in owners[order]], pa.int64())
    offsets = pa.array(np.concatenate(([0], np.cumsum(pieces))).astype(np.int32))
    return pa.RecordBatch.from_arrays([
        pa.array([row.tobytes() for row in matrix], pa.binary()), pa.array(ends[last].astype(np.int32)), lists(pieces + 1, edges, pa.int32()),
        lists(pieces, at, pa.int32()), pa.ListArray.from_arrays(offsets, documents), lists(pieces, firsts[order], pa.int32())],
        ["ids", "n_tokens", "cu_seqlens", "resets", "doc_ids", "doc_offsets"])


def pack_documents(docs: DataFrame, ranks: bytes, row_tokens: int = ROW_TOKENS, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Rows of ``row_tokens`` ids (little-endian, 16 bits where the vocabulary
    allows), where each text in them begins (``resets``: positions start again
    at 0), the bounds of all texts (``cu_seqlens``), and for each text its
    document and its offset there.  The end token also fills what stays free."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(shared.value)
        end, held, owners, tokens = encoder.n_vocab, [], [], 0
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    ids = np.append(encoder.encode_to_numpy(text or "", disallowed_special=()), np.uint32(end))
                    held.append(ids.astype(np.uint16) if end < 2**16 else ids)
                    owners.append(doc_id)
                    tokens += len(ids)
                    if tokens >= group_tokens:
                        yield pack(held, owners, row_tokens, end)
                        held, owners, tokens = [], [], 0
        if held:
            yield pack(held, owners, row_tokens, end)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(packed, PACKED)


def write_matrices(packed: DataFrame, path: str, row_tokens: int = ROW_TOKENS) -> DataFrame:
    """Write packed rows as numpy files in ``path``: ``*.ids.npy`` (a matrix),
    ``*.cu_seqlens.npy`` and ``*.resets.npy`` (flat, with ``*.pieces.npy`` texts
    per row), and for each text its document (``*.doc_ids.npy``; null where
    ``*.doc_known.npy`` is false) and ``*.doc_offsets.npy``.  Returns one row per
    set of files.

    Files have names with a dot in front until all are written, so that those of
    tasks that were lost and run again are never taken for training rows.  The matrix of a set
    gets its name last."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(path)
        system.create_dir(root, recursive=True)
        for batch in batches:
            if len(batch):
                name, width = uuid.uuid4().hex, len(batch["ids"][0].as_py()) // row_tokens
                flat, owners = lambda column: batch[column].flatten().to_numpy(zero_copy_only=False), batch["doc_ids"].flatten()
                arrays = {"ids": np.frombuffer(b"".join(batch["ids"].to_pylist()), f"<u{width}").reshape(-1, row_tokens),
                          "pieces": batch["resets"].value_lengths().to_numpy(), "cu_seqlens": flat("cu_seqlens"), "resets": flat("resets"),
                          "doc_ids": owners.fill_null(0).to_numpy(), "doc_known": owners.is_valid().to_numpy(zero_copy_only=False), "doc_offsets": flat("doc_offsets")}
                for kind, values in arrays.items():
                    np.save(buffer := io.BytesIO(), values)
                    with system.open_output_stream(f"{root}/.{name}.{kind}.npy") as out:
                        out.write(buffer.getvalue())
                yield pa.RecordBatch.from_pydict({"name": [name], "n_rows": [len(batch)], "n_tokens": [int(batch["n_tokens"].to_numpy().sum())]})

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(path)
        for batch in batches:
            for name in batch["name"].to_pylist():
                for kind in KINDS:
                    if system.get_file_info(f"{root}/.{name}.{kind}.npy").type == fs.FileType.File:  # else an earlier attempt has moved it
                        system.move(f"{root}/.{name}.{kind}.npy", f"{root}/{name}.{kind}.npy")
            yield batch

    columns = "name string, n_rows long, n_tokens long"
    return stored(stored(packed.mapInArrow(write, columns), "written-files").mapInArrow(publish, columns), "packed-files")


def read_matrices(files: DataFrame, path: str) -> DataFrame:
    """The packed rows of the sets of files that ``files`` names."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(path)

        def load(name: str, kind: str) -> np.ndarray:
            with system.open_input_stream(f"{root}/{name}.{kind}.npy") as file:
                return np.load(io.BytesIO(file.read()))

        for batch in batches:
            for name in batch["name"].to_pylist():
                pieces, edges = load(name, "pieces"), load(name, "cu_seqlens")
                offsets = pa.array(np.concatenate(([0], np.cumsum(pieces))).astype(np.int32))
                owners = pa.ListArray.from_arrays(offsets, pa.array(load(name, "doc_ids"), pa.int64(), mask=~load(name, "doc_known")))
                yield pa.RecordBatch.from_arrays([
                    pa.array([row.tobytes() for row in load(name, "ids")], pa.binary()), pa.array(edges[np.cumsum(pieces + 1) - 1], pa.int32()),
                    lists(pieces + 1, edges, pa.int32()), lists(pieces, load(name, "resets"), pa.int32()), owners,
                    lists(pieces, load(name, "doc_offsets"), pa.int32())], ["ids", "n_tokens", "cu_seqlens", "resets", "doc_ids", "doc_offsets"])

    return files.select("name").mapInArrow(read, PACKED)


def packed_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The corpus as packed training rows, written as numpy files to the shared
    folder and read from there."""
    path = new_work_dir(spark, "packed-matrices")
    files = write_matrices(pack_documents(read_documents(spark, tables_dir), read_file(RANK_FILE, vocabulary)), path)
    return read_matrices(files.repartition(max(1, files.count()), "name"), path)
