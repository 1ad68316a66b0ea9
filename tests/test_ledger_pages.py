"""Pages of a stored ledger equal those of a full sort and open only their own parts."""

import random
from pathlib import Path

import pytest

from recordflow.operators import ledger_pages as lp

COLUMNS = "id long, run_id long, source_key string, resolved boolean, error_reason string"


@pytest.fixture(scope="module")
def errors():
    """Two thirds of the errors are of one source; some lack a source, a state or an id."""
    pick = random.Random(5)
    ids = [None, *pick.sample(range(10_000), 899)]
    return [(i, pick.choice([1, 2]), pick.choice(["A", "A", "A", "A", "B", None]),
             pick.choice([True, False, False, None]), f"reason {i}") for i in ids]


@pytest.fixture(scope="module")
def stored(spark, errors, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("ledger") / "paged")
    lp.store_ledger(spark.createDataFrame(errors, COLUMNS).repartition(7), path, rows_per_part=60)
    return path


def sorted_page(errors, limit, offset, **filters):
    at = {"run_id": 1, "source_key": 2, "resolved": 3}
    matches = sorted((e for e in errors if all(e[at[k]] == v for k, v in filters.items())),
                     key=lambda e: (e[0] is not None, e[0]))
    end = None if limit is None else offset + limit
    return [(offset + k + 1, len(matches), *e) for k, e in enumerate(matches[offset:end])]


@pytest.mark.parametrize("limit, offset, filters", [
    (20, 0, {}), (50, 40, {}), (200, 333, {}), (None, 850, {}), (None, 0, {"source_key": "B"}),
    (25, 100, {"source_key": "A", "resolved": False}), (10, 95, {"run_id": 2, "source_key": "B"}),
    (0, 10, {}), (10, 5_000, {}), (10, 0, {"source_key": "none such"})])
def test_page_equals_a_full_sort(spark, errors, stored, limit, offset, filters):
    page = lp.page_stored_errors(spark, stored, limit=limit, offset=offset, **filters)
    got = page.select("position", "total", *[c.split()[0] for c in COLUMNS.split(", ")]).collect()
    assert sorted(map(tuple, got)) == sorted_page(errors, limit, offset, **filters)


def test_a_page_opens_only_its_own_parts(spark, errors, tmp_path):
    path = str(tmp_path / "paged")
    lp.store_ledger(spark.createDataFrame(errors, COLUMNS), path, rows_per_part=60)
    want = sorted_page(errors, 10, 500)
    ids = [row[2] for row in want]
    ledger = lp.stored_ledger(spark, path)
    used = {r[lp.PART] for r in ledger.where(ledger["id"].isin(ids)).collect()}
    assert len(used) <= 2
    for file in Path(path, "rows").glob("*/*.parquet"):
        if int(file.parent.name.split("=")[1]) not in used:
            file.write_bytes(b"broken on purpose: reading this part fails the test")
    got = lp.page_stored_errors(spark, path, limit=10, offset=500).collect()
    assert sorted(r.position for r in got) == [row[0] for row in want]


def test_repeated_ids_and_an_empty_ledger(spark, tmp_path):
    same = spark.createDataFrame([(7, 1, "A", False, "x")] * 30, COLUMNS)
    lp.store_ledger(same, str(tmp_path / "same"), rows_per_part=4)
    got = lp.page_stored_errors(spark, str(tmp_path / "same"), limit=5, offset=20).collect()
    assert sorted(r.position for r in got) == [21, 22, 23, 24, 25]
    lp.store_ledger(same.limit(0), str(tmp_path / "none"))
    assert lp.page_stored_errors(spark, str(tmp_path / "none"), limit=5).isEmpty()
