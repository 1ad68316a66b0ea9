import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from recordflow.llm import alignment
from recordflow.llm.alignment import align_tokens, byte_level_bytes, chunk_bitmaps
from recordflow.llm.pieces import piece_model
from recordflow.llm.tokens import tokenizer_json
from tests.llm.test_pieces import texts

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")


def brute_force(rows):
    """All token pairs of whole texts compared byte range by byte range."""
    first = Tokenizer.from_str(tokenizer_json("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_proto=piece_model("piece_bpe_32k.model"))
    byte = byte_level_bytes()

    def ranges(ids, pieces):
        ends = np.cumsum([len(p) for p in pieces]).tolist()
        return list(zip(ids, [0, *ends], ends))

    found = []
    for doc_id, text in rows:
        raw = (" " + (text or "")).encode()
        encoded = first.encode(" " + (text or ""), add_special_tokens=False)
        a = ranges(encoded.ids, [bytes(byte[c] for c in t) for t in encoded.tokens])
        ids = second.encode(text or "")
        pieces = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                  else second.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        b = ranges(ids, pieces)
        if not text or b"".join(pieces) != raw:
            found.append((doc_id, 0, 0, [], []))
            continue
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        groups, last = [], 0
        for cut in sorted({e for _, _, e in a} & {e for _, _, e in b}):
            groups.append(",".join(str(i) for i, s, e in a if last < e <= cut) + "|"
                          + ",".join(str(i) for i, s, e in b if last < e <= cut))
            last = cut
        found.append((doc_id, len(a), len(b), groups, links))
    counts = Counter(pair for *_, links in found for pair in set(links))
    most = defaultdict(int)
    for (i, _), n in counts.items():
        most[i] = max(most[i], n)
    return sorted((doc_id or -1, n_a, n_b, len(groups), len(links),
                   sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links),
                   hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
                  for doc_id, n_a, n_b, groups, links in found)


def aligned(table):
    rows = align_tokens(table, tokenizer_json("byte_bpe_50k.json"),
                        piece_model("piece_bpe_32k.model")).collect()
    return sorted((r.doc_id or -1, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum,
                   r.groups_sha256) for r in rows)


def test_links_and_counts_equal_brute_force(docs):
    made = [None, "", " ", "\n", "the cat, the cat and the cats", "the cat, the cat and the cats",
            "uneasily  unhappy\n\nendings ", "<|endoftext|> <s>", "a▁b", "日本語のテキスト naïveté", *texts(60)]
    made += [f"{word} the same words {word}s" for word in ("token", "align", "corpus")] * 12
    ids = [None, *range(1, len(made))]
    assert aligned(docs(made, ids)) == brute_force(zip(ids, made))


def test_stored_odd_documents(odd_docs):
    short = odd_docs.where("coalesce(length(text), 0) < 3000")
    assert aligned(short) == brute_force([(r.doc_id, r.text) for r in short.collect()])


def test_groups_are_kept_on_request_and_an_empty_table_has_none(docs):
    files = tokenizer_json("byte_bpe_50k.json"), piece_model("piece_bpe_32k.model")
    row = align_tokens(docs(["unhappy cats"]), *files, keep_groups=True).first()
    assert hashlib.sha256(row.groups.encode()).hexdigest() == row.groups_sha256
    assert align_tokens(docs(["x"]).limit(0), *files).count() == 0


def test_bitmaps_hold_each_documents_number_of_links(monkeypatch):
    monkeypatch.setattr(alignment, "BITS_AT_ONCE", 1 << 10)
    chance = np.random.default_rng(3)
    places = np.sort(chance.integers(0, 500, 20_000))
    links = chance.zipf(1.3, 20_000) % 300
    times = defaultdict(lambda: np.zeros(500, "int64"))
    documents = Counter()
    for pairs, plane, counts, dense, bits in chunk_bitmaps(links, places, 500):
        for pair, count, one in zip(pairs.tolist(), counts.tolist(), bits):
            table = pa.table({"dense": [dense], "bits": pa.array([one.as_py()], pa.binary())})
            alignment._add_bitmaps(times[pair], table, np.array([1 << max(plane, 0)]))
            documents[pair] += count if plane < 0 else 0
    for pair in set(links.tolist()):
        want = np.bincount(places[links == pair], minlength=500)
        assert (times[pair] == want).all() and documents[pair] == (want > 0).sum()


def test_very_long_white_space_is_encoded_whole():
    tokenizer = alignment.ByteLevelTokenizer(tokenizer_json("byte_bpe_50k.json"))
    text = "word" + " " * 1_000_000 + "\n" + "x" * 100_000
    assert tokenizer.widths[tokenizer.encode(text)].sum() == len(text)
