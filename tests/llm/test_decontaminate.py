import random

from recordflow.llm.decontaminate import benchmark_overlaps

rng = random.Random(1)
VOCABULARY = [f"w{k}" for k in range(3000)]


def some(n):
    return [rng.choice(VOCABULARY) for _ in range(n)]


def benchmark(spark, items):
    return spark.createDataFrame([(i, " ".join(w) if w is not None else None)
                                  for i, w in enumerate(items)], "item_id long, text string")


def test_passages_are_found_with_words_replaced_and_clean_texts_are_not(spark, docs):
    items = [some(n) for n in (40, 30, 60, 25, 50)]
    texts = []
    for k, item in enumerate(items * 4):
        copy = list(item)
        for at in range(k % 7, len(copy), 9):  # every ninth word differs
            copy[at] = "changed"
        texts.append(" ".join(some(30)) + ", " + " ".join(copy).upper() + ".\n" + " ".join(some(5)))
    texts += [" ".join(some(200)) for _ in range(50)]
    got = benchmark_overlaps(docs(texts), benchmark(spark, items)).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(k, k % 5) for k in range(20)}
    for r in got:  # but for the changed words, at most three before the first of them are lost
        changed = len(range(r.doc_id % 7, r.item_words, 9))
        assert r.item_words - changed - 3 <= r.matched_words <= r.item_words - changed


def test_short_items_are_found_with_any_word_changed(spark, docs):
    item = some(15)
    texts = [" ".join(some(20) + item[:k] + ["changed"] + item[k + 1:] + some(20)) for k in range(15)]
    got = benchmark_overlaps(docs(texts), benchmark(spark, [item])).collect()
    assert {(r.doc_id, r.matched_words) for r in got} == {(k, 14) for k in range(15)}


def test_short_parts_and_odd_rows_match_nothing(spark, docs):
    item = some(40)
    items = benchmark(spark, [item, None, [], ["a"] * 3])
    texts = [" ".join(item[:9]), None, "", "a a a a", " ".join(item[5:11] + some(20))]
    assert benchmark_overlaps(docs(texts), items).count() == 0
    assert benchmark_overlaps(docs([]), items).count() == 0
    assert benchmark_overlaps(docs(texts), items.limit(0)).count() == 0


def test_repeated_rows_and_rows_without_id(spark, docs):
    item = some(20)
    text = " ".join(item)
    got = benchmark_overlaps(docs([text] * 4, [1, 1, None, None]), benchmark(spark, [item]))
    assert {tuple(r) for r in got.collect()} == {(1, 0, 20, 20), (None, 0, 20, 20)}
    assert got.count() == 2


def test_items_shorter_than_a_mask_are_found_word_for_word(spark, docs):
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, "Who wrote it then"),
                                   (3, "the capital")], "item_id long, text string")
    texts = ["So: what is the CAPITAL of france", "what is the capital of spain", None, "",
             "who wrote it then? Who wrote it, then?"]
    rows = benchmark_overlaps(docs(texts), items).collect()
    assert sorted(tuple(r) for r in rows) == [(0, 1, 6, 6), (4, 2, 4, 4)]
