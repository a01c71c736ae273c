"""Brute-force, single-process versions of the load rules, used as test oracles.

Files are judged one at a time in (received_at, file_name) order with plain
Python sets, exactly as the rules read; nothing here is distributed.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pandas as pd

TOKENS = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}


def missing(v) -> bool:
    return v is None or (isinstance(v, float) and pd.isna(v)) or v in TOKENS


def norm(v):
    return None if missing(v) else v


def bigint(v):
    t = v.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.0*)?", t):
        return None
    n = int(t.split(".")[0])
    return n if -(2**63) <= n < 2**63 else None


def double(v):
    t = v.strip(" ")
    return float(t) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", t) else None


def boolean(v):
    t = v.strip(" ").lower()
    return {"1": True, "true": True, "0": False, "false": False}.get(t)


def sequential_load(lines: pd.DataFrame, keys: list[list[str]], typed: dict, not_null: list[str]):
    """Return (accepted file names in order, reasons by file, stored-by map key -> file)."""
    lines = lines.drop_duplicates(["file_name", "line_no"])
    order = lines.groupby("file_name")["received_at"].min().reset_index().sort_values(["received_at", "file_name"])
    stored: dict = {}
    reasons: dict = {}
    for f in order["file_name"]:
        rows = lines[lines.file_name == f]
        records = rows.to_dict("records")
        reason = None
        for r in records:
            for c, fn in typed.items():
                v = norm(r[c])
                if v is not None and fn(v) is None:
                    reason = reason or "type"
        if reason is None:
            for c in not_null:
                if any(norm(r[c]) is None for r in records):
                    reason = "not_null"
        file_keys = []
        if reason is None:
            for i, cols in enumerate(keys):
                seen = set()
                for r in records:
                    vals = []
                    for c in cols:
                        v = norm(r[c])
                        if v is not None and c in typed:
                            v = typed[c](v)
                        vals.append(v)
                    if any(v is None for v in vals):
                        continue
                    k = (i, *vals)
                    if k in seen:
                        reason = "key_in_file"
                    seen.add(k)
                    file_keys.append(k)
        if reason is None and any(k in stored for k in file_keys):
            reason = "key_stored"
        reasons[f] = reason
        if reason is None:
            for k in file_keys:
                stored[k] = f
    return reasons, stored


def moment(v):
    t = v.strip(" ")
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?", t):
        return None
    try:
        return dt.datetime.fromisoformat(t)
    except ValueError:
        return None


def date(v):
    t = v.strip(" ")
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


def lenient_double(v):
    """A double that may have a decimal comma."""
    return double(v.replace(",", ".")) if v.count(",") < 2 and not ("," in v and "." in v) else None


def lenient_moment(v):
    """A moment that may start with the day."""
    day_first = re.fullmatch(r"([0-9]{2})\.([0-9]{2})\.([0-9]{4}) (.*)", v.strip(" "))
    return moment("{2}-{1}-{0} {3}".format(*day_first.groups()) if day_first else v)


CONVERTERS = {"BIGINT": bigint, "DOUBLE": double, "TIMESTAMP_NTZ": moment, "DATE": date, "BOOLEAN": boolean}
LENIENT = CONVERTERS | {"DOUBLE": lenient_double, "TIMESTAMP_NTZ": lenient_moment}


def typed_columns(spec, converters=CONVERTERS) -> dict:
    return {c: converters[spec.type_of(c)] for c in spec.typed_columns}


def values(record: dict, columns: list[str], typed: dict) -> tuple:
    """The record's fields as a load stores them."""
    found = [norm(record[c]) for c in columns]
    return tuple(typed[c](v) if v is not None and c in typed else v for c, v in zip(columns, found))


def line_faults(lines: pd.DataFrame, spec, typed: dict) -> set:
    """(file_name, line_no, reason) for every fault of every line."""
    keys = [list(k) for k in spec.keys]
    _, stored = sequential_load(lines, keys, typed, list(spec.not_null))
    lines = lines.drop_duplicates(["file_name", "line_no"])
    order = lines.groupby("file_name")["received_at"].min().reset_index().sort_values(["received_at", "file_name"])
    rank = {f: i for i, f in enumerate(order["file_name"])}
    records = lines.to_dict("records")
    held = [[(i, *values(r, k, typed)) for i, k in enumerate(keys)] for r in records]
    held = [[k for k in own if None not in k] for own in held]
    in_file = Counter((r["file_name"], k) for r, own in zip(records, held) for k in own)
    found = set()
    for r, own in zip(records, held):
        line = (r["file_name"], r["line_no"])
        if any(norm(r[c]) is not None and fn(norm(r[c])) is None for c, fn in typed.items()):
            found.add((*line, "type"))
        if any(norm(r[c]) is None for c in spec.not_null):
            found.add((*line, "not_null"))
        if any(in_file[line[0], k] > 1 for k in own):
            found.add((*line, "key_in_file"))
        if any(k in stored and rank[stored[k]] < rank[line[0]] for k in own):
            found.add((*line, "key_stored"))
    return found
