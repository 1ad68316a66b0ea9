"""Aligning the tokens of two tokenizers over a whole corpus.

Two tokens of different tokenizers are linked where they cover a common byte. How
many documents link a pair tells how far the two tokens stand for each other, so
the corpus is indexed by pair. Documents are dealt into chunks and numbered in
them, and each pair has a compressed bitmap of a chunk's documents that link it:
a plain bitmap where they are many, a list of numbers where they are few. Further
bitmaps, the planes, hold how often a document links the pair beyond the first
time, one for each binary digit. A pair's bitmaps have a document in common
nowhere, so their union has as many documents as all of them together. With these
counts the bitmaps go back to their chunks, where each document adds up its own.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, BooleanType, IntegerType, LongType,
                               StringType, StructField, StructType)

from recordflow.llm.pieces import SPACE
from recordflow.session import fresh_path
from recordflow.sources.tables import store

#: A chunk of documents ends at so many links, or at 65,536 documents.
CHUNK_LINKS = 3_000_000
#: Bitmaps of one chunk are made for so many bits at a time.
BITS_AT_ONCE = 1 << 25

#: How byte-level tokenizers of this kind cut a text before they merge bytes.
BYTE_LEVEL_PARTS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                    r"|\s+(?!\S)|\s+")
# The fast encoder can't take much longer stretches of white space.
_LONG_BLANK = re.compile(r"\s{10000}")


def byte_level_bytes() -> dict[str, int]:
    """The byte for which each character of a byte-level vocabulary stands.

    Printable Latin-1 characters stand for themselves, and the characters from
    U+0100 on for the other bytes in their order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteLevelTokenizer:
    """Encodes with a byte-level ``tokenizers`` file; special tokens' strings are plain text.

    tiktoken does so six times as fast as the library the file is made for, if
    the ids follow the order of the merges.
    """

    def __init__(self, definition: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self._whole = Tokenizer.from_str(definition)
        self._whole.encode_special_tokens = True
        byte = byte_level_bytes()
        special = self._whole.get_added_tokens_decoder()
        ranks = {bytes(byte[c] for c in t): i
                 for t, i in self._whole.get_vocab(False).items() if i not in special}
        self.widths = np.zeros(self._whole.get_vocab_size(), "int64")
        for token, i in ranks.items():
            self.widths[i] = len(token)
        merged = ["".join(m if isinstance(m, list) else m.split(" "))
                  for m in json.loads(definition)["model"]["merges"]]
        ids = [self._whole.token_to_id(t) for t in merged]
        self._fast = (Encoding("bytes", pat_str=BYTE_LEVEL_PARTS, mergeable_ranks=ranks,
                               special_tokens={}) if ids == sorted(ids) else None)

    def encode(self, text: str) -> list[int]:
        if self._fast and not _LONG_BLANK.search(text):
            return self._fast.encode_ordinary(text)
        return self._whole.encode(text, add_special_tokens=False).ids


class TokenAligner:
    """Links the tokens of a byte-level tokenizer (A) and a sentencepiece model (B)."""

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self._a = ByteLevelTokenizer(definition)
        self._b = b = SentencePieceProcessor(model_proto=model)
        self._b_bytes = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i)
                         else b.id_to_piece(i).replace(SPACE, " ").encode()
                         for i in range(b.get_piece_size())]
        self._b_widths = np.array([len(piece) for piece in self._b_bytes])
        # Each id with what may follow it in the text of a group: first A's, then B's.
        self._written = [f"{i}{mark}" for size, marks in ((len(self._a.widths), ",|"),
                                                          (len(self._b_bytes), ",;"))
                         for i in range(size) for mark in marks]

    def align(self, text: str) -> tuple[str, int, np.ndarray, int]:
        """The groups as text, their number, all links (``a << 32 | b``) and the number of A tokens.

        Nothing if the text is empty or the tokens don't spell it.
        """
        raw = (" " + text).encode()
        listed = self._b.encode(text, num_threads=1) if text else []
        if b"".join([self._b_bytes[i] for i in listed]) != raw:
            return "", 0, np.empty(0, "int64"), 0
        a, b = np.array(self._a.encode(" " + text)), np.array(listed)
        a_ends, b_ends = np.cumsum(self._a.widths[a]), np.cumsum(self._b_widths[b])
        ends = np.zeros(len(raw) + 1, "int8")  # bytes where tokens of A (1), B (2) or both (3) end
        ends[a_ends] = 1
        ends[b_ends] += 2
        # Between two ends the text belongs to one token of each: they are linked there.
        at = np.flatnonzero(ends)
        kinds = ends[at]
        a_link = np.cumsum(np.r_[0, kinds[:-1] & 1])
        b_link = np.cumsum(np.r_[0, kinds[:-1] >> 1])
        # A group lists its tokens of A before those of B.
        a_last, b_last = ends[a_ends] == 3, ends[b_ends] == 3
        a_before = np.r_[0, np.flatnonzero(a_last) + 1]
        b_before = np.r_[0, np.flatnonzero(b_last) + 1]
        written = np.empty(len(a) + len(b), "int64")
        written[np.arange(len(a)) + np.repeat(b_before[:-1], np.diff(a_before))] = 2 * a + a_last
        written[np.arange(len(b)) + np.repeat(a_before[1:], np.diff(b_before))] = (
            2 * (len(self._a.widths) + b) + b_last)
        groups = "".join([self._written[i] for i in written.tolist()])
        return groups[:-1], len(a_before) - 1, a[a_link] << 32 | b[b_link], len(a)


@lru_cache(maxsize=1)
def _worker_aligner(definition: str, model: bytes) -> TokenAligner:
    """The aligner of this Python worker, kept from task to task."""
    return TokenAligner(definition, model)


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.r_[0, ends].astype("int32")
    return pa.Array.from_buffers(pa.binary(), len(ends),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])


def chunk_bitmaps(links: np.ndarray, places: np.ndarray, documents: int) -> Iterator[tuple]:
    """Bitmaps of the ``documents`` of a chunk by linked pair.

    ``links`` are all links of the chunk and ``places`` the numbers of their
    documents. Yields ``(pairs, plane, documents in each bitmap, dense, bits)``:
    plane -1 holds all documents of a pair and plane ``k`` those where digit ``k``
    of the number of further links is set.
    """
    pairs, codes = np.unique(links, return_inverse=True)
    codes, times = np.unique(codes.astype("int64") << 16 | places, return_counts=True)
    rows, places, more = codes >> 16, codes & 0xFFFF, times - 1
    width = -(-documents // 8)
    for plane in range(-1, int(more.max(initial=0)).bit_length()):
        of_plane = slice(None) if plane < 0 else (more >> plane & 1).astype(bool)
        row, place = rows[of_plane], places[of_plane]
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        counts = np.diff(np.r_[starts, len(row)])
        dense = 2 * counts > width
        few = np.repeat(~dense, counts)
        yield (pairs[row[starts[~dense]]], plane, counts[~dense], False,
               _binary(place[few].astype("<u2"), np.cumsum(2 * counts[~dense])))
        many = np.flatnonzero(dense)
        for part in np.split(many, range(0, len(many), max(1, BITS_AT_ONCE // (8 * width)))[1:]):
            bits = np.zeros((len(part), 8 * width), bool)
            for at, group in enumerate(part):
                bits[at, place[starts[group]:starts[group] + counts[group]]] = True
            yield (pairs[row[starts[part]]], plane, counts[part], True,
                   _binary(np.packbits(bits, axis=1, bitorder="little"),
                           width * np.arange(1, len(part) + 1)))


_POSTING = StructType([
    StructField("pair", LongType()), StructField("plane", IntegerType()),
    StructField("documents", LongType()), StructField("dense", BooleanType()),
    StructField("bits", BinaryType())])


def _index(docs: DataFrame, definition: str, model: bytes, keep_groups: bool) -> DataFrame:
    """One row for each document and one for each bitmap, with their ``chunk``."""
    of_document = StructType([
        StructField("doc_id", docs.schema["doc_id"].dataType), StructField("place", IntegerType()),
        *(StructField(c, LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")),
        StructField("groups_sha256", StringType()), StructField("groups", StringType())])
    schema = StructType([StructField("chunk", LongType()), *of_document, *_POSTING])
    types = pa.schema([("chunk", pa.int64()), ("doc_id", pa.null()), ("place", pa.int32()),
                       ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                       ("n_links", pa.int64()), ("groups_sha256", pa.string()),
                       ("groups", pa.string()), ("pair", pa.int64()), ("plane", pa.int32()),
                       ("documents", pa.int64()), ("dense", pa.bool_()), ("bits", pa.binary())])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _worker_aligner(definition, model)
        chunk, held, links, sizes = TaskContext.get().partitionId() << 32, 0, [], []
        wanted = types

        def rows(count: int, **columns) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(count, chunk)) if f.name == "chunk" else
                 pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(count, f.type)
                 for f in wanted], schema=wanted)

        def bitmaps() -> Iterator[pa.RecordBatch]:
            places = np.repeat(np.arange(len(sizes)), sizes)
            for pairs, plane, counts, dense, bits in chunk_bitmaps(np.concatenate(links), places,
                                                                   len(sizes)):
                if len(pairs):
                    yield rows(len(pairs), pair=pairs, plane=np.full(len(pairs), plane),
                               documents=counts, dense=np.full(len(pairs), dense), bits=bits)

        for batch in batches:
            wanted = types.set(1, pa.field("doc_id", batch.schema.field(0).type))
            first, out = 0, []
            for row, text in enumerate(batch.column(1), 1):
                groups, n_groups, found, n_a = aligner.align(text.as_py() or "")
                out.append((len(sizes), n_a, groups.count(",") + 2 * n_groups - n_a, n_groups,
                            len(found), hashlib.sha256(groups.encode()).hexdigest() if groups else "",
                            groups if keep_groups else None))
                links.append(found)
                sizes.append(len(found))
                held += len(found)
                full = held >= CHUNK_LINKS or len(sizes) == 1 << 16
                if full or row == batch.num_rows:
                    columns = dict(zip(of_document.names[1:], zip(*out)))
                    yield rows(row - first, doc_id=batch.column(0).slice(first, row - first), **columns)
                    first, out = row, []
                if full:
                    yield from bitmaps()
                    chunk, held, links, sizes = chunk + 1, 0, [], []
        if sizes:
            yield from bitmaps()

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(index, schema)


def _add_bitmaps(sums: np.ndarray, bitmaps: pa.Table, weights: np.ndarray) -> None:
    """Add each bitmap's weight to all of its documents."""
    dense = bitmaps["dense"].to_numpy()
    for many in (False, True):
        chosen = bitmaps["bits"].filter(pa.array(dense == many)).combine_chunks()
        weight = weights[dense == many]
        if isinstance(chosen, pa.ChunkedArray):
            chosen = chosen.chunk(0) if chosen.num_chunks else pa.array([], pa.binary())
        if not len(chosen):
            continue
        sizes = pc.binary_length(chosen).to_numpy()
        start = np.frombuffer(chosen.buffers()[1], "int32")[chosen.offset]
        data = np.frombuffer(chosen.buffers()[2], "uint8")[start:start + sizes.sum()]
        if not many:
            np.add.at(sums, data.view("<u2"), np.repeat(weight, sizes // 2))
            continue
        bits = data.reshape(len(chosen), -1)
        at_once = max(1, BITS_AT_ONCE // (8 * bits.shape[1]))
        for first in range(0, len(bits), at_once):
            row, place = np.nonzero(np.unpackbits(bits[first:first + at_once], axis=1,
                                                  bitorder="little"))
            np.add.at(sums, place, weight[first:first + at_once][row])


def align_tokens(docs: DataFrame, definition: str, model: bytes,
                 keep_groups: bool = False) -> DataFrame:
    """Align two tokenizers' tokens of each whole ``text`` and rate their links.

    ``definition`` is the text of a byte-level ``tokenizers`` file (A), which
    reads each text with a space before it, and ``model`` the content of a
    sentencepiece model (B), which adds that space itself. Returns one row per document:

    - ``doc_id``, ``n_a``, ``n_b``: its number of tokens;
    - ``n_groups``, ``groups_sha256``: where tokens of both end at the same byte the
      text is cut into groups, written ``a1,a2|b1;a3|b2,b3``; ``keep_groups`` adds that
      text as ``groups``;
    - ``n_links``: pairs of tokens that overlap;
    - ``count_sum``: how many documents link each of those pairs of ids, added up;
    - ``n_best``: links whose pair has the highest such count of all pairs with its A id.

    Texts that are null or empty, or that the tokens don't spell, have zeros and
    empty texts. Repeated rows are documents each, a null ``doc_id`` stays null,
    and other columns are left out.
    """
    index = store(_index(docs, definition, model, keep_groups),
                  fresh_path(docs.sparkSession, "token-links"))
    bitmaps = index.where("pair is not null").select("chunk", *_POSTING.names)
    counts = bitmaps.where("plane = -1").groupBy("pair").agg(F.sum("documents").alias("count"))
    # One row for each token of A: the vocabulary bounds this broadcast.
    best = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("count").alias("most"))
    rated = (counts.withColumn("a", F.shiftright("pair", 32)).join(F.broadcast(best), "a")
             .select("pair", "count", (F.col("count") == F.col("most")).alias("is_best")))
    of_document = [c for c in index.columns if c not in _POSTING.names
                   and (keep_groups or c != "groups")]
    together = (index.where("pair is null").select(*of_document)
                .unionByName(bitmaps.join(rated, "pair").drop("pair", "documents"),
                             allowMissingColumns=True))
    out = StructType([*(index.schema[c] for c in of_document if c not in ("chunk", "place")),
                      StructField("n_best", LongType()), StructField("count_sum", LongType())])

    def rate(rows: pa.Table) -> pa.Table:
        is_document = pc.is_valid(rows["place"])
        documents, found = rows.filter(is_document), rows.filter(pc.invert(is_document))
        place = documents["place"].to_numpy()
        sums = np.zeros((2, place.max() + 1), "int64")
        if found.num_rows:
            times = np.left_shift(1, np.maximum(found["plane"].to_numpy(), 0)).astype("int64")
            _add_bitmaps(sums[0], found, times * found["is_best"].to_numpy())
            _add_bitmaps(sums[1], found, times * found["count"].to_numpy())
        return pa.table([*(documents[c] for c in out.names[:-2]),
                         pa.array(sums[0][place]), pa.array(sums[1][place])], names=out.names)

    return together.groupBy("chunk").applyInArrow(rate, out)
