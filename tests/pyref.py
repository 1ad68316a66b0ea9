"""Plain-Python versions of the cleansing rules, used as brute-force references."""

import json
import re

from recordflow.schema import JSON_FIELDS, TARGET_FIELDS

CONTROL = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\x7f]")
WS = re.compile("[\t\n\x0b\x0c\r \xa0  -     　﻿]+")
HINT = re.compile("[\xc2\xc3][\x80-\xbf]")


def strip(v):
    return None if v is None else CONTROL.sub("", v)


def repair(v):
    if v is None or not HINT.search(v) or any(ord(c) > 0xFF for c in v):
        return v
    try:
        out = v.encode("latin-1").decode("utf-8")
    except UnicodeDecodeError:
        return v
    return v if "�" in out else out


def collapse(v):
    return None if v is None else WS.sub(" ", v).strip(" ")


def nulls(v):
    return None if v is not None and v.lower() in ("", "null", "n/a", "-") else v


def sanitize(v):
    return nulls(collapse(repair(strip(v))))


def target(attrs, mappings):
    """The target fields of cleansed ``attrs``; None if the lead can't be contacted.

    ``mappings`` are one source's registry rows.
    """
    found, packed = {}, {}
    for m in sorted(mappings, key=lambda m: m.source_column.encode()):
        value = attrs.get(m.source_column)
        if m.destination_field not in TARGET_FIELDS or value is None:
            continue
        if m.destination_field in JSON_FIELDS:
            name = m.additional_info_key or m.source_column
            packed.setdefault(m.destination_field, {})[name] = value
        else:
            found[m.destination_field] = value
    if "phoneUnformatted" not in found or "email" not in found:
        return None
    found |= {f: json.dumps(v, ensure_ascii=False, separators=(",", ":")) for f, v in packed.items()}
    return {f: found.get(f) for f in TARGET_FIELDS}
