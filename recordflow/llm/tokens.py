"""Token ids of whole documents.

The tokenizers here never join text across white space, so a document's ids
are those of its words, one after another. Words repeat far more than
documents do: each Python worker keeps the ids of the words it has seen and
sends only new ones to the tokenizer. Texts in Latin letters are split into
the tokenizer's own word parts at once, which repeat even more.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from recordflow.llm.alignment import byte_level_bytes

#: Words whose ids a worker keeps before it starts over (about 40 MB).
CACHED_WORDS = 200_000
#: How ``word_bpe_49k.json`` splits a word.
WORD_BPE_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: A worker hands on its pieces in batches of about so many bytes.
BATCH_BYTES = 4 << 20

# Python counts these four separators as white space; Unicode's White_Space,
# which the tokenizers go by, doesn't.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WHITE_SPACE = re.compile(r"(?:(?![\x1c-\x1f])\s)+")
# Latin letters, dashes and quotation marks: NFC leaves them alone, and their lower case doesn't
# depend on neighbours, as that of others may.
_PLAIN = "\x00-\u012f\u0131-\u024f\u2010-\u2027"
_NOT_PLAIN = re.compile(f"[^{_PLAIN}]")


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The text of a ``tokenizers`` file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def words(text: str) -> list[str]:
    """The parts of ``text`` between Unicode white space."""
    if _SEPARATORS.search(text):
        return [w for w in _WHITE_SPACE.split(text) if w]
    return text.split()


def _plain_parts(parts: str) -> re.Pattern[str]:
    """``parts`` for lower-cased plain texts and for Python's own, faster ``re``."""
    import regex

    plain = "".join(sorted(set(
        "".join(re.findall(f"[{_PLAIN}]", "".join(map(chr, range(0x2028))))).lower())))
    for kind in (r"\p{L}", r"\p{N}"):
        parts = parts.replace(kind, "".join(regex.findall(kind, plain)))
    return re.compile(parts.replace(r"\s", "\t-\r \x85\xa0"))


class PartIds(dict):
    """The ids of word parts, by part; those of a new part are found when it is asked for.

    tiktoken merges bytes in the order of the ids, and so does a byte-level
    tokenizer whose ids follow its merges. Its mark for the end of a word is a
    space here, which no part holds.
    """

    def __init__(self, model: dict):
        from tiktoken import Encoding

        byte, mark = byte_level_bytes(), model["end_of_word_suffix"]
        ranks = {bytes(byte[c] for c in t.removesuffix(mark)) + b" " * t.endswith(mark): i
                 for t, i in model["vocab"].items()}
        self._encode = Encoding("parts", pat_str="(?s).+", mergeable_ranks=ranks,
                                special_tokens={}).encode_ordinary

    def __missing__(self, part: str) -> bytes:
        ids = self[part] = array("I", self._encode(part + " ")).tobytes()
        return ids


def _merges_in_order(model: dict) -> bool:
    """Whether a model marks the end of words and numbers its tokens in the order of its merges."""
    ids = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))]
           for m in model["merges"]]
    return bool(model.get("end_of_word_suffix")) and ids == sorted(ids)


class WordTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids, word by word.

    ``parts`` is the pattern by which a byte-level tokenizer splits lower-cased
    words further, as ``word_bpe_49k.json`` does, with letters, numbers and white
    space only in brackets (``[\\p{L}]+``). Texts in Latin letters are then split
    here, so that "Word," and "word" share the ids of "word".
    """

    def __init__(self, definition: str, parts: str | None = None,
                 cached_words: int = CACHED_WORDS):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._split = None
        self._words: dict[str, bytes] = {}
        self._parts: dict[str, bytes] = {}
        if parts and _merges_in_order(model := json.loads(definition)["model"]):
            self._split, self._parts = _plain_parts(parts).findall, PartIds(model)
        self._most = cached_words

    def _is_plain(self, text: str) -> bool:
        """Whether ``text`` can be split here; if not, only the tokenizer may."""
        return (self._split is not None and (text.isascii() or not _NOT_PLAIN.search(text))
                and not any(s in text for s in self._special))

    def _encode_plain(self, text: str) -> bytes:
        return b"".join(map(self._parts.__getitem__, self._split(text.lower())))

    def encode(self, text: str) -> bytes:
        if len(self._parts) > self._most:
            self._parts.clear()
        if self._is_plain(text):
            return self._encode_plain(text)
        listed, known = words(text), self._words
        if len(known) > self._most:
            known.clear()
        new = []
        for w in dict.fromkeys(listed):
            if w not in known:
                if self._is_plain(w):
                    known[w] = self._encode_plain(w)
                else:
                    new.append(w)
        if new:
            for w, e in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                known[w] = array("I", e.ids).tobytes()
        return b"".join([known[w] for w in listed])


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str, parts: str | None) -> WordTokenizer:
    """The tokenizer of this Python worker, which keeps its words from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
    return WordTokenizer(definition, parts)


def token_pieces(docs: DataFrame, definition: str, capacity: int = 4096,
                 end_id: int = 1, parts: str | None = None) -> DataFrame:
    """Tokenize ``text`` and cut what is longer than ``capacity`` tokens.

    Each document's ids end with ``end_id``. Returns one row per piece:
    ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length`` and ``ids`` (binary, little-endian unsigned 32-bit). Only a
    document's last piece may be shorter than ``capacity``. A null or empty
    text is the end id alone. Repeated rows are separate documents, a null
    ``doc_id`` stays null, and other columns are left out.

    ``definition`` is the text of a ``tokenizers`` file whose tokenizer splits
    at white space, and ``parts`` how it splits words (:class:`WordTokenizer`).
    """
    schema = StructType([
        StructField("doc_id", docs.schema["doc_id"].dataType), StructField("piece", IntegerType()),
        StructField("start", LongType()), StructField("length", LongType()),
        StructField("ids", BinaryType())])
    end, width = end_id.to_bytes(4, "little"), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(definition, parts)
        for batch in batches:
            keys, out, held = batch.column(0), [], 0

            def rows():
                columns = list(zip(*out))
                return pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int32()),
                     pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int64()),
                     pa.array(columns[4], pa.binary())], names=schema.names)

            for row, text in enumerate(batch.column(1)):
                ids = tokenizer.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    out.append((row, piece, at // 4, len(part) // 4, part))
                held += len(ids)
                if held > BATCH_BYTES:
                    yield rows()
                    out, held = [], 0
            if out:
                yield rows()

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(cut, schema)
