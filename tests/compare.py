"""Comparing a job's rows with rows computed another way (used by the tests).

Rows are normalised before comparison: timestamps to naive UTC, floats to
nine decimals, maps to sorted item tuples, so that an independent engine's
answer can be compared with Spark's regardless of row order.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import re
from collections.abc import Iterable


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 9))
    if isinstance(v, dict):
        return ("m", tuple(sorted((str(k), _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        if v and all(isinstance(x, tuple) and len(x) == 2 for x in v):
            return ("m", tuple(sorted((str(k), _norm(x)) for k, x in v)))
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", v)
    if v is None:
        return ("0", "")
    return ("s", str(v))


def normalize_rows(rows: Iterable) -> list[tuple]:
    return sorted(tuple(_norm(x) for x in r) for r in rows)


def diff_rows(got: Iterable, want: Iterable, limit: int = 5) -> str:
    """Empty when equal as multisets; otherwise a short description."""
    a, b = normalize_rows(got), normalize_rows(want)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return (f"{len(a)} rows vs {len(b)} expected\n only in result: {only_a}\n"
            f" only expected: {only_b}")


def moved_columns(df) -> set[str]:
    """Names of the columns that the plan of ``df`` sends from task to task."""
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        df.explain("formatted")
    moved = re.findall(r"^\(\d+\) (?:Broadcast)?Exchange\nInput \[\d+\]: \[(.*)\]", shown.getvalue(), re.M)
    assert moved
    return {c.split("#")[0] for columns in moved for c in columns.split(", ")}
