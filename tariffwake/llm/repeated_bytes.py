"""Cuts every stretch of ``length`` bytes out of a document that a document with a smaller id has as well.

Equal stretches have to meet in one task.  Each stretch therefore names an anchor: of
all 20-byte strings in it, the first one with the lowest hash.  Equal stretches name
equal anchors.  Neighbouring stretches mostly share theirs, so they travel together,
as one piece of text.

1. The documents are stored in blocks, once; later steps read a block where it lies.
2. Only anchors that two documents have matter.  Blocks count theirs, and the
   counts are added up by hash.
3. The pieces of these anchors are sorted by merging Burrows-Wheeler transforms
   (``burrows_wheeler``), which shows equal stretches and the first document of each.
4. The answers return to the blocks, which cut their documents.

What leaves a block is reduced to one row per anchor or piece there, so that copies of
a document, however many, are few rows.  The pieces of an anchor that is found very
often are sent as single stretches, each to the task of its own hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffwake.llm.burrows_wheeler import Shard, equal_stretches
from tariffwake.sources.buckets import write_bucketed
from tariffwake.sources.workspace import fresh_dir

LENGTH = 50
BLOCK_BYTES = 5 << 20
MOST_BUCKETS = 100_000
CROWDED = 100_000
# Text that is hashed, and pieces that are sorted, at a time: enough to keep in a processor's cache.
CHUNK_BYTES = 1 << 15
SORTED_BYTES = 1 << 15

_GRAM = 20
_VALUE_OF_BYTE = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)
_PLACE = np.uint64(0xFFFFFFFF)
# Anchors are named by 48 bits of their hash, the upper ones.  Two that share a name cost work, but no stretch.
_NAME = np.uint64(0xFFFFFFFFFFFF0000)

_PIECES = "part bigint, block bigint, n int, size int, packed binary"
# What is known of a piece, beside its text.
_PIECE = np.dtype([("route", "u8"), ("anchor", "i8"), ("content", "i8"), ("first_doc", "i8"), ("last_doc", "i8"), ("shift", "i4"), ("size", "i4")])
_ANSWERS = "block bigint, anchor bigint, content bigint, first int, last int, doc bigint"
_CUTS = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"


class Chunk(NamedTuple):
    """Some documents of a block, and their anchors: the first and last place where a stretch begins that names each."""

    doc_ids: list[int | None]
    starts: np.ndarray
    data: bytes
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray

    def doc_of(self, place: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, place, "right") - 1

    def different_anchors(self) -> np.ndarray:
        """Each document's anchors, once; the free bits of a name tell the documents of a chunk apart."""
        return np.unique(self.anchor | self.doc_of(self.first).astype(np.uint64) & ~_NAME) & _NAME


def anchors(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last stretch, and hash, of every anchor of documents that begin at ``starts`` and end where the next begins."""
    gram = min(_GRAM, length)
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    values, width = _VALUE_OF_BYTE[data], 1
    while width < gram:
        step = min(width, gram - width)
        values = values[:-step] * _FACTOR ^ (values[step:] >> np.uint64(7)) + values[step:] * np.uint64(2 * width + 1)
        width += step
    hashes = (values ^ values >> np.uint64(29)) * _FACTOR
    # The place in the lower half lets the first of equal hashes win, and names it.
    lowest, width = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64), 1
    while width < length - gram + 1:
        step = min(width, length - gram + 1 - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    place = (lowest & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    last = np.append(first[1:], len(place)) - 1
    place = place[first]
    # A stretch that runs into the next document is none.
    doc = np.searchsorted(starts, place, "right") - 1
    first = np.maximum(first, starts[doc])
    last = np.minimum(last, np.append(starts[1:], len(data))[doc] - length)
    within = first <= last
    # The lowest hashes are much alike; multiplied, they spread evenly over the parts.
    return first[within], last[within], hashes[place[within]] * _FACTOR & _NAME


def chunks(block: pa.Table, length: int) -> Iterator[Chunk]:
    """The documents of a block that have an id and are long enough, in parts of about ``CHUNK_BYTES``."""
    doc_ids, texts, size = [], [], 0

    def chunk() -> Chunk:
        data, starts = b"".join(texts), np.cumsum([0, *map(len, texts[:-1])])
        return Chunk(doc_ids, starts, data, *anchors(np.frombuffer(data, np.uint8), starts, length))

    for doc_id, text in zip(block["doc_id"].to_pylist(), block["text"], strict=True):
        text = text.as_py()
        if doc_id is None or len(text) < length:
            continue
        doc_ids.append(doc_id)
        texts.append(text)
        size += len(text)
        if size >= CHUNK_BYTES:
            yield chunk()
            doc_ids, texts, size = [], [], 0
    if texts:
        yield chunk()


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part that each hash belongs to; parts are ranges of hashes."""
    return ((hashes >> _HALF) * np.uint64(parts) >> _HALF).astype(np.int64)


def contains(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def part_slices(hashes: np.ndarray, parts: int) -> tuple[list[int], list[slice]]:
    """The parts that ordered hashes belong to, and where each part's hashes are."""
    part = part_of(hashes, parts)
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    return part[starts].tolist(), [slice(a, b) for a, b in zip(starts, np.append(starts[1:], len(part)), strict=True)]


def packed(names: np.ndarray) -> bytes:
    """Six bytes of each name, all first ones together, then all second ones: ordered names then compress well."""
    return np.ascontiguousarray(names).view(np.uint8).reshape(-1, 8)[:, 2:].T.tobytes()


def unpacked(column: pa.ChunkedArray) -> np.ndarray:
    short = [np.frombuffer(value, np.uint8).reshape(6, -1) for value in column.to_pylist()]
    names = np.concatenate(short or [np.zeros((6, 0), np.uint8)], axis=1).T
    return np.ascontiguousarray(np.pad(names, ((0, 0), (2, 0)))).view(np.uint64).ravel()


def packed_pieces(about: np.ndarray, pieces: list[bytes]) -> tuple[int, int, bytes]:
    """How many pieces, their bytes in all, and both ``about`` (a ``_PIECE`` each) and the text, compressed."""
    data = about.view(np.uint8).reshape(len(about), -1).T.tobytes() + b"".join(pieces)
    return len(about), len(data), pa.compress(data, codec="zstd", asbytes=True)


def unpacked_pieces(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The block of each piece, what is known of it, and its text."""
    numbers, about, texts = rows["n"].to_numpy(), [np.zeros(0, _PIECE)], []
    for n, size, value in zip(numbers.tolist(), rows["size"].to_pylist(), rows["packed"], strict=True):
        data = pa.decompress(value.as_buffer(), size, codec="zstd")
        width = n * _PIECE.itemsize
        about.append(np.ascontiguousarray(np.frombuffer(data, np.uint8, width).reshape(-1, n).T).view(_PIECE).ravel())
        texts.append(memoryview(data)[width:])
    about = np.concatenate(about)
    ends = np.cumsum(about["size"], dtype=np.int64)
    text = pa.Array.from_buffers(pa.large_binary(), len(about), [None, pa.py_buffer(np.append(0, ends)), pa.py_buffer(b"".join(texts))])
    return np.repeat(rows["block"].to_numpy(), numbers), about, text


def content_hash(piece: bytes) -> int:
    return int.from_bytes(blake2b(piece, digest_size=8).digest(), "little", signed=True)


def _count_anchors(length: int, parts: int):
    """The anchors of a block with the number of documents that have each, a row for each part."""

    def count(block: pa.Table) -> pa.Table:
        found = [chunk.different_anchors() for chunk in chunks(block, length)]
        hashes, counts = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
        part, slices = part_slices(hashes, parts)
        columns = {
            "part": pa.array(part, pa.int64()),
            "block": pa.array([block["block"][0].as_py()] * len(slices), pa.int64()),
            "hashes": pa.array([packed(hashes[s]) for s in slices], pa.binary()),
            "counts": pa.array([counts[s].astype(np.int32).tobytes() for s in slices], pa.binary()),
        }
        return pa.table(columns)

    return count


def _repeated_anchors(crowded: int):
    """For each block, which of its anchors of one part several documents have, and which very many."""

    def repeated(rows: pa.Table) -> pa.Table:
        hashes = unpacked(rows["hashes"])
        _, which = np.unique(hashes, return_inverse=True)
        totals = np.bincount(which, np.frombuffer(b"".join(rows["counts"].to_pylist()), np.int32))[which]
        sizes = [len(value.as_buffer()) // 6 for value in rows["hashes"]]
        ends = np.cumsum(sizes)
        slices = [slice(end - size, end) for end, size in zip(ends, sizes, strict=True)]
        usual, often = (totals > 1) & (totals <= crowded), totals > crowded
        pick = lambda marked: pa.array([packed(hashes[s][marked[s]]) for s in slices], pa.binary())
        return pa.table({"block": rows["block"], "usual": pick(usual), "crowded": pick(often)})

    return repeated


def _block_pieces(length: int, parts: int):
    """The different pieces of a block around repeated anchors, with the lowest and highest document that has each.

    They travel compressed, a row for each part, as neighbouring pieces have most of their text in common with others.
    A part of a piece has the hash of the whole piece as ``content``, and its place there as ``shift``.
    """

    def pieces(block: pa.Table, repeated: pa.Table) -> pa.Table:
        usual, crowded = (np.sort(unpacked(repeated[name])) for name in ("usual", "crowded"))
        found: dict[tuple[int, bytes], list[int]] = {}
        for chunk in chunks(block, length):
            wanted = np.flatnonzero(contains(usual, chunk.anchor) | contains(crowded, chunk.anchor))
            docs = chunk.doc_of(chunk.first[wanted]).tolist()
            for doc, first, last, anchor in zip(docs, chunk.first[wanted].tolist(), chunk.last[wanted].tolist(), chunk.anchor[wanted].tolist(), strict=True):
                doc_id = chunk.doc_ids[doc]
                ids = found.setdefault((anchor, chunk.data[first : last + length]), [doc_id, doc_id])
                if doc_id < ids[0]:
                    ids[0] = doc_id
                elif doc_id > ids[1]:
                    ids[1] = doc_id
        number, rows = block["block"][0].as_py() if block.num_rows else None, []
        often = set(crowded.tolist())
        for (anchor, piece), (lowest, highest) in found.items():
            if anchor not in often:
                rows.append((anchor, anchor, 0, 0, piece, lowest, highest))
                continue
            content = content_hash(piece)
            for shift in range(len(piece) - length + 1):
                stretch = piece[shift : shift + length]
                rows.append((content_hash(stretch) & 0xFFFFFFFFFFFFFFFF, anchor, content, shift, stretch, lowest, highest))
        route, anchor, content, shift, piece, lowest, highest = zip(*rows, strict=True) if rows else [()] * 7
        about = np.zeros(len(rows), _PIECE)
        about["route"], about["anchor"] = np.array(route, np.uint64), np.array(anchor, np.uint64).view(np.int64)
        about["content"], about["shift"], about["size"] = content, shift, list(map(len, piece))
        about["first_doc"], about["last_doc"] = lowest, highest
        order = np.argsort(about["route"], kind="stable")
        about = about[order]
        part, slices = part_slices(about["route"], parts)
        sent = [(p, number, *packed_pieces(about[s], [piece[i] for i in order[s]])) for p, s in zip(part, slices, strict=True)]
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
        columns = zip(*sent, strict=True) if sent else [()] * 5
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [field.split()[0] for field in _PIECES.split(", ")])

    return pieces


def earliest_documents(pieces: list[bytes], docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For all stretches of the pieces, the lowest of the ``docs`` whose piece has it: piece, first and last stretch, document."""
    half = (len(pieces) + 1) // 2
    shards = Shard(pieces[:half]), Shard(pieces[half:])
    places, interval = equal_stretches(*shards, length)
    starts = np.cumsum([0, *(len(piece) + 1 for piece in pieces)])
    piece = np.repeat(np.arange(len(pieces)), np.diff(starts))[places]
    lowest = np.minimum.reduceat(docs[piece], np.flatnonzero(np.diff(interval, prepend=-1)))[interval]
    order = np.argsort(places)
    places, piece, lowest = places[order], piece[order], lowest[order]
    first = np.flatnonzero(np.concatenate([[True], (piece[1:] != piece[:-1]) | (lowest[1:] != lowest[:-1])]))
    last = np.append(first[1:], len(places)) - 1
    return piece[first], places[first] - starts[piece[first]], places[last] - starts[piece[first]], lowest[first]


def _part_answers(length: int):
    """For each piece of a block, the stretches that a document below its highest one has, and the lowest such document."""

    def answers(rows: pa.Table) -> pa.Table:
        block, about, text = unpacked_pieces(rows)
        order = np.argsort(about["route"], kind="stable")
        block, about = block[order], about[order]
        encoded = text.take(pa.array(order)).dictionary_encode()
        which, pieces = encoded.indices.to_numpy(), encoded.dictionary.to_pylist()
        docs = np.full(len(pieces), np.iinfo(np.int64).max)
        np.minimum.at(docs, which, about["first_doc"])
        # Pieces are numbered in order of their route; a route's pieces stay together.
        _, leader = np.unique(which, return_index=True)
        route = about["route"][leader]
        # A piece that is its anchor's only one has no stretch in common with others.
        starts = np.flatnonzero(np.concatenate([[True], route[1:] != route[:-1]]))
        alone = np.repeat(np.diff(starts, append=len(route)) == 1, np.diff(starts, append=len(route)))
        sizes = np.array(list(map(len, pieces)))
        single = np.flatnonzero(alone)
        found = [(single, np.zeros(len(single), np.int64), sizes[single] - length, docs[single])]
        shared = np.flatnonzero(~alone)
        starts = np.flatnonzero(np.concatenate([[True], route[shared][1:] != route[shared][:-1]])[: len(shared)])
        group = np.cumsum(sizes[shared])[starts] // SORTED_BYTES
        edges = np.append(starts[np.flatnonzero(np.diff(group, prepend=-1))], len(shared))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            piece, *rest = earliest_documents([pieces[i] for i in shared[a:b]], docs[shared[a:b]], length)
            found.append((shared[a:b][piece], *rest))
        piece, first, last, doc = map(np.concatenate, zip(*found, strict=True))
        order = np.argsort(piece, kind="stable")
        piece, first, last, doc = piece[order], first[order], last[order], doc[order]

        # Lay each piece's findings beside all rows that have it.
        size = np.bincount(piece, minlength=len(pieces))
        begin = np.cumsum(size) - size
        row = np.repeat(np.arange(len(which)), size[which])
        at = np.arange(len(row)) - np.repeat(np.cumsum(size[which]) - size[which], size[which]) + begin[which[row]]
        useful = doc[at] < about["last_doc"][row]
        row, at = row[useful], at[useful]
        shift, content, whole = about["shift"][row], about["content"][row], which[row]
        hashes = np.zeros(len(pieces), np.int64)
        for i in np.unique(whole[content == 0]):
            hashes[i] = content_hash(pieces[i])
        content = np.where(content == 0, hashes[whole], content)
        columns = block[row], about["anchor"][row], content, (first[at] + shift).astype(np.int32), (last[at] + shift).astype(np.int32), doc[at]
        return pa.table(list(columns), [field.split()[0] for field in _ANSWERS.split(", ")])

    return answers


def _cut_documents(length: int):
    """The documents of a block without the stretches that an earlier one has."""

    def cut(block: pa.Table, answers: pa.Table) -> pa.Table:
        found: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        for anchor, content, *rest in zip(*(answers[name].to_pylist() for name in ("anchor", "content", "first", "last", "doc")), strict=True):
            found.setdefault((anchor, content), []).append(tuple(rest))
        hashes = np.unique(answers["anchor"].to_numpy()).view(np.uint64)
        hashes.sort()
        rows = []
        for chunk in chunks(block, length):
            wanted = np.flatnonzero(contains(hashes, chunk.anchor))
            docs, starts, ends = chunk.doc_of(chunk.first[wanted]).tolist(), [], []
            names = chunk.anchor[wanted].view(np.int64).tolist()
            for doc, begin, end, anchor in zip(docs, chunk.first[wanted].tolist(), chunk.last[wanted].tolist(), names, strict=True):
                for first, last, other in found.get((anchor, content_hash(chunk.data[begin : end + length])), ()):
                    if other < chunk.doc_ids[doc]:
                        starts.append(begin + first)
                        ends.append(begin + last + length)
            edges = np.append(chunk.starts, len(chunk.data))
            depth = np.bincount(starts, minlength=edges[-1] + 1) - np.bincount(ends, minlength=edges[-1] + 1) if starts else np.zeros(edges[-1] + 1, np.int64)
            removed = np.cumsum(depth[:-1]) > 0
            data = np.frombuffer(chunk.data, np.uint8)
            for doc_id, a, b in zip(chunk.doc_ids, edges[:-1], edges[1:], strict=True):
                gone = removed[a:b]
                spans = int(gone[0]) + int((gone[1:] > gone[:-1]).sum())
                rows.append((doc_id, b - a, int(gone.sum()), spans, data[a:b][~gone].tobytes() if spans else chunk.data[a:b]))
        # The others can't hold such a stretch.
        for doc_id, text in zip(block["doc_id"].to_pylist(), block["text"], strict=True):
            text = text.as_py()
            if doc_id is None or len(text) < length:
                rows.append((doc_id, len(text), 0, 0, text))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        columns = zip(*rows, strict=True) if rows else [()] * 5
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [field.split()[0] for field in _CUTS.split(", ")])

    return cut


def in_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """``doc_id`` and ``text`` as bytes, stored in blocks of about ``block_bytes``, and how many such blocks the text fills."""
    text: Column = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows, size = docs.select(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    filled = size // block_bytes + 1
    block = F.floor(F.monotonically_increasing_id() / F.lit(max(1, rows // filled)))
    stored = docs.select(block.alias("block"), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    return write_bucketed(stored, fresh_dir(docs.sparkSession, "blocks"), "block", min(filled, MOST_BUCKETS)), filled


def cut_repeated_bytes(docs: DataFrame, length: int = LENGTH, block_bytes: int = BLOCK_BYTES, crowded: int = CROWDED) -> DataFrame:
    """Each document's text, in UTF-8 bytes, without the stretches of ``length`` bytes that a smaller ``doc_id`` has.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (stretches of removed
    bytes that don't touch) and ``kept``, the rest as binary: a cut may fall within a
    character.  Every text is judged as it came, not by what is left of others.  A null
    text is an empty one.  Rows with one id don't count as earlier for each other;
    rows without an id stay whole and are no reason to cut others.
    """
    blocks, parts = in_blocks(docs, block_bytes)
    counted = blocks.groupBy("block").applyInArrow(_count_anchors(length, parts), "part bigint, block bigint, hashes binary, counts binary")
    repeated = counted.groupBy("part").applyInArrow(_repeated_anchors(crowded), "block bigint, usual binary, crowded binary")
    pieces = blocks.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(_block_pieces(length, parts), _PIECES)
    answers = pieces.groupBy("part").applyInArrow(_part_answers(length), _ANSWERS)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_cut_documents(length), _CUTS)
