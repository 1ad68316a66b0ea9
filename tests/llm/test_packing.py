import json
import os
import random
from array import array

import pytest

from recordflow.llm.packing import crossover, evolve, fewest, pack_documents
from recordflow.llm.tokens import WORD_BPE_PARTS, WordTokenizer, token_pieces, tokenizer_json

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")


@pytest.fixture(scope="module")
def definition():
    return tokenizer_json("word_bpe_49k.json")


def test_word_by_word_ids_equal_the_tokenizers_own(definition):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(definition)
    own = WordTokenizer(definition, WORD_BPE_PARTS, cached_words=50)
    rng = random.Random(1)
    letters = "aAzÉéßÄö'sStTlLvV \t\n\x1c\x85\xa0012٣½²ª_-.,!ΣσςİıÅ漢😀\x00ǅẞ"
    for k in range(3000):
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 20)))
        text += " x<|endoftext|>y" * (k % 9 == 0)
        assert list(array("I", own.encode(text))) == whole.encode(text, add_special_tokens=False).ids


def test_plain_texts_do_not_need_the_slow_tokenizer(definition):
    """It takes most of the time, and dashes and quotation marks are in most texts."""
    from tokenizers import Tokenizer

    text = "“It’s” – she'd said… Ⱥé½² " + " ".join(map(chr, [*range(0x130), *range(0x131, 0x250)]))
    own = WordTokenizer(definition, WORD_BPE_PARTS)
    own._tokenizer = None
    whole = Tokenizer.from_str(definition).encode(text, add_special_tokens=False)
    assert list(array("I", own.encode(text))) == whole.ids


def test_merges_spell_every_token_of_the_vocabulary(definition):
    """Then merging bytes in the order of the ids gives the tokenizer's own ids."""
    from tokenizers import Tokenizer

    parsed = json.loads(definition) | {"normalizer": None, "pre_tokenizer": None, "added_tokens": []}
    for mark in ("</w>", None):
        model = parsed["model"] | {"end_of_word_suffix": mark}
        tokens = {t: i for t, i in model["vocab"].items() if t.endswith("</w>") == bool(mark)}
        encoded = Tokenizer.from_str(json.dumps(parsed | {"model": model})).encode_batch_fast(
            [t.removesuffix("</w>") for t in tokens])
        assert [e.ids for e in encoded] == [[i] for i in tokens.values()]


def test_crossover_and_evolution_keep_every_piece_once():
    rng = random.Random(2)
    sizes = [rng.randint(20, 60) for _ in range(120)]
    first, second = ([[i] for i in range(120)], [[i] for i in reversed(range(120))])
    for bins in (crossover(first, second, sizes, 100, rng), evolve(sizes, 100, [], 3)):
        assert sorted(i for b in bins for i in b) == list(range(120))
        assert all(sum(sizes[i] for i in b) <= 100 for b in bins)


def test_evolution_gets_better_than_best_fit():
    """Over ten sets of pieces it saves sequences that no best-fit start saves, and never adds one."""
    saved = []
    for seed in range(10):
        rng = random.Random(seed)
        sizes = [rng.randint(20, 70) for _ in range(60)]
        started, evolved = (len(evolve(sizes, 150, [], 1, generations=g)) for g in (0, 40))
        assert fewest(sizes, 150) <= evolved <= started
        saved.append(started - evolved)
    assert sum(saved) > 0


@pytest.mark.parametrize("texts", [[], [None, "", "one"], ["word " * 50, "a b c", None] * 40])
def test_sequences_hold_all_pieces_without_gaps(spark, docs, definition, texts):
    pieces = token_pieces(docs(texts), definition, capacity=16, end_id=1)
    rows = pack_documents(pieces, capacity=16).toPandas()
    assert rows["length"].sum() == pieces.groupBy().sum("length").first()[0] or not texts
    rows = rows.sort_values(["sequence_id", "offset"])
    before = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
    assert (before == rows["offset"]).all()
    assert (rows["offset"] + rows["length"] <= 16).all()
    for _, part in rows[rows["doc_id"] == 0].groupby("doc_id"):
        part = part.sort_values("piece")
        assert list(part["start"]) == list(part["length"].cumsum() - part["length"])
