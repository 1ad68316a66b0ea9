"""Token counts that follow edits without tokenizing whole documents again.

A document is cut at word starts into segments of a few hundred characters,
the leaves of a binary tree that holds the token count and the length of every
subtree. An edit finds its segments by descending the tree, re-encodes these
alone, with the segment before where the edit joined two words, and updates the
sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from recordflow.llm.tokens import WordTokenizer, worker_tokenizer

SEGMENT = 400
#: A segment that edits have grown to so many times its size has the tree built anew.
MOST_GROWTH = 8

# White space after something else: no token reaches across. See tokens.words for the separators.
_CUT = re.compile(r"(?<=\S)(?=(?![\x1c-\x1f])\s)")
_STARTS_APART = re.compile(r"(?![\x1c-\x1f])\s")


def cut(text: str, size: int) -> list[str]:
    """Segments of at least ``size`` characters that start with white space, but for the first."""
    parts, at = [], 0
    while at < len(text):
        m = _CUT.search(text, at + size)
        parts.append(text[at:m.start() if m else len(text)])
        at += len(parts[-1])
    return parts or [""]


class CountedText:
    """A text with its tree: ``tokens[1]`` is its token count, and node k's children are 2k, 2k+1."""

    def __init__(self, tokenizer: WordTokenizer, text: str, chars: list[int] | None = None,
                 tokens: list[int] | None = None):
        self._tokenizer, self.encoded_chars = tokenizer, 0
        if chars:
            self.chars, self.tokens, self._half = chars, tokens, len(chars) // 2
            self.leaves, at = [], 0
            for n in chars[self._half:]:
                self.leaves.append(text[at:at + n])
                at += n
        else:
            self._build(text)

    def _build(self, text: str) -> None:
        parts = cut(text, SEGMENT)
        self._half = 1 << (len(parts) - 1).bit_length()
        self.leaves = parts + [""] * (self._half - len(parts))
        self.chars, self.tokens = [0] * (2 * self._half), [0] * (2 * self._half)
        self._encode(0, len(parts) - 1)

    def _encode(self, first: int, last: int) -> None:
        """Count the leaves from ``first`` to ``last`` and sum up above them."""
        nodes = range(self._half + first, self._half + last + 1)
        for node in nodes:
            leaf = self.leaves[node - self._half]
            self.chars[node] = len(leaf)
            self.tokens[node] = len(self._tokenizer.encode(leaf)) // 4
            self.encoded_chars += len(leaf)
        low, high = nodes[0] // 2, nodes[-1] // 2
        while low:  # a lone leaf is the root itself
            for node in range(low, high + 1):
                for tree in (self.chars, self.tokens):
                    tree[node] = tree[2 * node] + tree[2 * node + 1]
            low, high = low // 2, high // 2

    def _leaf_at(self, offset: int) -> tuple[int, int]:
        """The leaf that holds a character, and the character's place in it."""
        node = 1
        while node < self._half:
            node *= 2
            if offset >= self.chars[node] and self.chars[node + 1]:
                offset -= self.chars[node]
                node += 1
        return node - self._half, offset

    def replace(self, start: int, end: int, text: str) -> None:
        """Put ``text`` where the characters from ``start`` to before ``end`` are."""
        first, head = self._leaf_at(start)
        last, tail = self._leaf_at(max(start, end - 1))
        tail += end > start
        region = self.leaves[first][:head] + text + self.leaves[last][tail:]
        while first and not _STARTS_APART.match(region):  # its first word may go on to the left
            first -= 1
            region = self.leaves[first] + region
        slots = last - first + 1
        if len(region) > MOST_GROWTH * SEGMENT * slots:
            self._build("".join(self.leaves[:first]) + region + "".join(self.leaves[last + 1:]))
            return
        parts = cut(region, -(-len(region) // slots))
        self.leaves[first:last + 1] = parts + [""] * (slots - len(parts))
        self._encode(first, last)


def recount_tokens(docs: DataFrame, definition: str, parts: str | None = None) -> DataFrame:
    """Apply each row's ``edits`` to its ``text`` and keep its token count up to date.

    ``edits`` is an array of ``(start, end, text)`` that don't overlap, in
    characters of the text before any edit; null means none. ``char_tree`` and
    ``token_tree``, if ``docs`` has them from an earlier call, are used instead
    of tokenizing the text. Returns ``doc_id``, the edited ``text``, both trees,
    ``tokens_before``, ``tokens_after`` and ``encoded_chars``, how many characters
    the edits had tokenized. A null text counts as empty, repeated rows stay,
    and other columns are left out. ``definition`` and ``parts`` are those of
    :class:`~recordflow.llm.tokens.WordTokenizer`.
    """
    numbers = [StructField(n, LongType()) for n in ("tokens_before", "tokens_after", "encoded_chars")]
    schema = StructType([docs.schema["doc_id"], StructField("text", StringType()),
                         StructField("char_tree", ArrayType(LongType())),
                         StructField("token_tree", ArrayType(LongType())), *numbers])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(definition, parts)
        for batch in batches:
            rows = []
            for text, edits, chars, tokens in zip(*(batch.column(k) for k in range(1, 5))):
                tree = CountedText(tokenizer, text.as_py() or "", chars.as_py(), tokens.as_py())
                before, tree.encoded_chars = tree.tokens[1], 0
                # From the end on, so that the other edits' offsets stay right.
                for e in sorted(edits.as_py() or [], key=lambda e: (-e["start"], -e["end"])):
                    tree.replace(e["start"], e["end"], e["text"] or "")
                rows.append(("".join(tree.leaves), tree.chars, tree.tokens, before, tree.tokens[1],
                             tree.encoded_chars))
            columns = list(zip(*rows)) or [()] * 6
            longs = pa.list_(pa.int64())
            types = [pa.string(), longs, longs, pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns, types)], names=schema.names)

    trees = [F.col(c) if c in docs.columns else F.lit(None).cast("array<long>").alias(c)
             for c in ("char_tree", "token_tree")]
    return docs.select("doc_id", F.col("text").cast("string"), "edits", *trees).mapInArrow(count, schema)
