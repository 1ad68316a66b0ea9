"""Encoding texts with a sentencepiece model, with every piece's place in its source.

A sentencepiece model rewrites a text before it cuts it into pieces: by the
longest fitting rule of its compiled character map, by its handling of white
space, and with a mark before the first word. :class:`Normalizer` does that
rewriting itself and keeps, for each byte it writes, the source byte it stands
for. So each piece is known by the bytes of the original text that it covers,
which the rewritten text alone wouldn't tell.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

#: The mark that stands for a space in pieces.
SPACE = "▁"
#: A worker hands on its rows once they hold about so many ids.
BATCH_IDS = 500_000

# Kinds of pieces, as the model file numbers them.
_USER_DEFINED, _BYTE = 4, 6


def piece_model(name: str, folder: str | None = None) -> bytes:
    """The content of a sentencepiece model in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class CharacterMap:
    """A model's compiled rewriting rules: a double-array trie over the rules' left sides.

    The first four bytes give the trie's size, then come its 32-bit cells and
    after them the right sides, each ended by a zero byte. A cell holds the
    byte that leads to it, whether a rule ends there, and how far away its
    children lie.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self._cells = array("I", compiled[4:4 + size])
        self._texts = compiled[4 + size:]

    def longest_rule(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """The longest left side that starts at ``at``: its length and its right side."""
        cells, found = self._cells, None

        def children(cell: int) -> int:
            return (cell >> 10) << (8 if cell & 0x200 else 0)

        place = children(cells[0])
        for length, byte in enumerate(memoryview(text)[at:], 1):
            place ^= byte
            cell = cells[place]
            if cell & 0x800000FF != byte:
                break
            place ^= children(cell)
            if cell & 0x100:
                found = length, cells[place] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self._texts[found[1]:self._texts.index(b"\0", found[1])]

    def rewrite(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The text by these rules, and the source byte of each byte of it."""
        parts, source, at = [], [], 0
        while at < len(text):
            rule = self.longest_rule(text, at)
            if rule is None:
                lead = text[at]  # tells how many bytes the character has
                length = 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                parts.append(text[at:at + length])
                source.extend(range(at, at + length))
            else:
                length, right = rule
                parts.append(right)
                source.extend([at] * len(right))
            at += length
        return b"".join(parts), np.array(source, dtype="int64")


class Normalizer:
    """Rewrites texts as a model's ``normalizer_spec`` asks, and aligns them with the source."""

    def __init__(self, spec, mark_last: bool = False):
        self._rules = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self._squeeze, self._mark = spec.remove_extra_whitespaces, spec.add_dummy_prefix
        self._space = SPACE.encode() if spec.escape_whitespaces else b" "
        self._mark_last = mark_last

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The rewritten text, and the source byte at each of its byte positions.

        The positions include the end, so a piece from byte ``a`` to ``b`` of
        the rewritten text covers ``source[a]`` to ``source[b]`` of the original.
        """
        raw = text.encode()
        if self._rules:
            plain, source = self._rules.rewrite(raw)
        else:
            plain, source = raw, np.arange(len(raw))
        first, last = 0, len(raw)
        if self._squeeze:
            blank = np.frombuffer(plain, "uint8") == 0x20
            keep = ~blank
            keep[1:] |= ~blank[:-1]  # the first space after a word
            plain, source = np.frombuffer(plain, "uint8")[keep].tobytes(), source[keep]
            first = source[0] if plain else 0
        if not plain:
            return "", np.zeros(1, "int64")
        width = len(self._space)
        if width > 1:
            source = np.repeat(source, np.where(np.frombuffer(plain, "uint8") == 0x20, width, 1))
            plain = plain.replace(b" ", self._space)
        if self._mark and not self._mark_last:
            plain, source = self._space + plain, np.r_[[first] * width, source]
        while self._squeeze and plain.endswith(self._space):
            plain = plain[:-width]
            last = source[len(plain)]
        source = source[:len(plain)]
        if self._mark and self._mark_last:
            plain, source = plain + self._space, np.r_[source, [last] * width]
        return plain.decode(), np.r_[source, last].astype("int64")


class PieceTokenizer:
    """Encodes texts exactly as sentencepiece does, and places the pieces in the source."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        proto = ModelProto.FromString(model)
        if any(p.type == _USER_DEFINED for p in proto.pieces):
            raise ValueError("models with user-defined symbols are not supported")
        self._normalize = Normalizer(proto.normalizer_spec,
                                     proto.trainer_spec.treat_whitespace_as_suffix)
        # The texts are rewritten here; the encoder must take them as they are.
        spec = proto.normalizer_spec
        spec.precompiled_charsmap, spec.normalization_rule_tsv = b"", ""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
        self._encoder = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self._unknown = self._encoder.unk_id()
        self._widths = np.array([1 if p.type == _BYTE else len(p.piece.encode())
                                 for p in proto.pieces])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """A text's ids, and the source bytes where its pieces start, with the last one's end."""
        written, source = self._normalize(text)
        ids = np.array(self._encoder.encode(written, num_threads=1), "int32")
        bounds = np.zeros(len(ids) + 1, "int64")
        widths = self._widths[ids]
        if (ids == self._unknown).any():  # these are as wide as what they stand for
            pieces = self._encoder.encode(written, out_type=str, num_threads=1)
            widths = np.where(ids == self._unknown, [len(p.encode()) for p in pieces], widths)
        np.cumsum(widths, out=bounds[1:])
        return ids, source[bounds]


@lru_cache(maxsize=1)
def _worker_tokenizer(model: bytes) -> PieceTokenizer:
    """The tokenizer of this Python worker, kept from task to task."""
    return PieceTokenizer(model)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)]).astype("int32")
    values = np.concatenate(parts) if parts else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype("int32")))


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode each whole ``text`` with a sentencepiece model (the content of its file).

    Returns ``doc_id``, ``ids`` and ``bounds``: piece ``i`` covers the bytes
    ``bounds[i]`` to ``bounds[i + 1]`` of the text in UTF-8, none where the
    model added a mark. Begin and end ids are left out. A null text counts as
    empty and has no ids; its ``bounds`` are a single 0. Repeated rows are
    encoded each, a null ``doc_id`` stays null, and other columns are left out.
    """
    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType),
                         StructField("ids", ArrayType(IntegerType())),
                         StructField("bounds", ArrayType(IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _worker_tokenizer(model)
        for batch in batches:
            first, ids, bounds, held = 0, [], [], 0
            for row, text in enumerate(batch.column(1), 1):
                found, places = tokenizer.encode(text.as_py() or "")
                ids.append(found)
                bounds.append(places)
                held += len(found)
                if held > BATCH_IDS or row == batch.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, row - first), _lists(ids), _lists(bounds)],
                        names=schema.names)
                    first, ids, bounds, held = row, [], [], 0

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(encode, schema)


@lru_cache(maxsize=1)
def _worker_decoder(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Turn the column ``ids`` back into ``text``; all other columns stay.

    A column ``text`` that is there already is replaced. Null ids give a null
    text, no ids an empty one.
    """
    kept = [c for c in encoded.columns if c not in ("ids", "text")]
    schema = StructType([*(encoded.schema[c] for c in kept), StructField("text", StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _worker_decoder(model)
        for batch in batches:
            texts = [None if ids is None else decoder.decode(ids) if ids else ""
                     for ids in (row.as_py() for row in batch.column(batch.num_columns - 1))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())],
                                             names=schema.names)

    return encoded.select(*kept, "ids").mapInArrow(decode, schema)
