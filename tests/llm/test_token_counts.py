import os
import random

import pytest

from recordflow.llm import token_counts
from recordflow.llm.token_counts import CountedText, recount_tokens
from recordflow.llm.tokens import WORD_BPE_PARTS, WordTokenizer, tokenizer_json

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")


def test_counts_after_edits_equal_counts_from_scratch(monkeypatch):
    monkeypatch.setattr(token_counts, "SEGMENT", 12)
    tokenizer, rng = WordTokenizer(tokenizer_json("word_bpe_49k.json"), WORD_BPE_PARTS), random.Random(4)
    for _ in range(500):
        text = "".join(rng.choice("ab'sé .\n\t \x1c1") for _ in range(rng.randint(0, 150)))
        tree = CountedText(tokenizer, text)
        for _ in range(5):
            start = rng.randint(0, len(text))
            end = min(len(text), start + rng.choice([0, 1, 5, 40]))
            new = "".join(rng.choice("xy '\n") for _ in range(rng.choice([0, 1, 3, 60, 400])))
            tree.replace(start, end, new)
            text = text[:start] + new + text[end:]
            assert "".join(tree.leaves) == text
            assert tree.tokens[1] == len(tokenizer.encode(text)) // 4


def test_trees_are_used_again_and_little_is_encoded(spark):
    definition = tokenizer_json("word_bpe_49k.json")
    text = "some words of a long text " * 2000
    rows = [(1, text, [(5, 10, "terms")]), (2, None, None), (3, "", [(0, 0, "new")]), (None, "a", [])]
    first = recount_tokens(spark.createDataFrame(
        rows, "doc_id long, text string, edits array<struct<start:int,end:int,text:string>>"), definition)
    got = {r.doc_id: r for r in first.collect()}
    assert got[1].text.startswith("some terms of") and got[1].tokens_before == got[1].tokens_after
    assert 0 < got[1].encoded_chars < 2000
    assert (got[2].tokens_after, got[3].tokens_before, got[3].tokens_after) == (0, 0, 1)
    again = recount_tokens(first.selectExpr(
        "doc_id", "text", "char_tree", "token_tree",
        "array(named_struct('start', 0, 'end', 5, 'text', '')) edits").where("doc_id = 1"), definition)
    assert again.first().tokens_after == got[1].tokens_after - 1
