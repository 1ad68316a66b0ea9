import random

import numpy as np
import pytest

from recordflow.llm.repeats import find_runs, periodic_runs


def brute_force(words, least_words, least_times):
    """Every period tried at every start."""
    runs = []
    for period in range(1, len(words) // least_times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = any(all(words[i] == words[i + p] for i in range(start, start + length - p))
                          for p in range(1, period))
            if length >= max(least_words, least_times * period) and not smaller:
                runs.append((start, length, period))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def repeating(chance, alphabet):
    words = [chance.randrange(alphabet) for _ in range(chance.randrange(70))]
    if words and chance.random() < 0.6:
        start = chance.randrange(len(words))
        period = 1 + (len(words) - start) // chance.randrange(3, 9)
        words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
    return words


@pytest.mark.parametrize("least_times", [3, 4])
def test_runs_equal_brute_force(least_times):
    chance = random.Random(least_times)
    for _ in range(1500):
        words = repeating(chance, chance.choice([1, 2, 3, 9]))
        got = list(zip(*(c.tolist() for c in find_runs(np.array(words, "int64"), 6, least_times))))
        assert got == brute_force(words, 6, least_times)


def test_texts_are_searched_apart_and_collapsed(docs):
    chance = random.Random(1)
    lists = [[str(w) for w in repeating(chance, 3)] for _ in range(80)]
    texts = [None, "", " \n", "again and " * 4, "again and " * 4, "ha\xa0ha " * 300_000,
             *[" \t".join(words) for words in lists]]
    rows = periodic_runs(docs(texts, ids=[None, *range(1, len(texts))])).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = [w for w in (texts[row.doc_id or 0] or "").replace("\n", " ").replace("\t", " ").split(" ")
                 if w]
        assert row.n_words == len(words)
        got = [tuple(r) for r in row.runs]
        if len(words) < 1000:
            assert got == brute_force(words, 6, 4)
        dropped = {i for start, length, period in got for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    by_id = {r.doc_id: r for r in rows}
    assert by_id[3].collapsed == by_id[4].collapsed == "again and"
    assert [tuple(r) for r in by_id[5].runs] == [(0, 300_000, 1)] and by_id[5].collapsed == "ha\xa0ha"


def test_an_empty_table_and_too_few_periods(docs):
    assert periodic_runs(docs(["x"]).limit(0)).count() == 0
    with pytest.raises(ValueError):
        find_runs(np.zeros(9, "int64"), least_times=2)
