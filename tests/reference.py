"""Plain-Python reference implementations used as test oracles.

They follow the operators' stated rules directly, row by row, on data read
with pyarrow, so a Spark result can be compared with an independent one.
"""

from __future__ import annotations

import csv
import decimal
import io
import json
import re

import pyarrow.parquet as pq

FENCE = "```"


def table(data_dir: str, name: str):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def strip_fences(content):
    b = (content or "").strip()
    if b.startswith(FENCE):
        b = b[3:]
        if b.startswith("json"):
            b = b[4:]
    return b.rstrip("`").strip()


def _no_constants(name):
    raise ValueError(name)


def parse_status(error, content):
    """(status, elements) of one stored answer."""
    if error is not None:
        return "call_error", None
    body = strip_fences(content)
    try:
        v = json.loads(body, parse_constant=_no_constants)
    except ValueError:
        return "invalid_json", None
    if not isinstance(v, list):
        return "not_array", None
    if not all(isinstance(e, dict) for e in v):
        return "not_objects", None
    return "ok", v


def value_text(v):
    """Record value as text: strings unquoted, JSON null as None, others as JSON."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def chosen(requests, responses, stage):
    """request_id -> (request row, elements of its latest usable answer)."""
    reqs = {r["request_id"]: r for r in requests if r["stage"] == stage}
    best = {}
    for r in responses:
        if r["request_id"] not in reqs:
            continue
        st, v = parse_status(r["error"], r["content"])
        if st != "ok":
            continue
        key = (r["created_at"], r["content"])
        if r["request_id"] not in best or key > best[r["request_id"]][0]:
            best[r["request_id"]] = (key, v)
    return {k: (reqs[k], v) for k, (_, v) in best.items()}


def money(text):
    if text is None or not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", text):
        return None
    d = decimal.Decimal(text).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return d if abs(d) < 10 ** 16 else None


def whitespace_free_upper(s):
    return None if s is None else "".join(s.upper().split())


def csv_records(text):
    """Non-blank records of a CSV text as lists of field texts."""
    rows = list(csv.reader(io.StringIO(text or "", newline="")))
    return [r for r in rows if r and "".join(r).strip() != "" or (r and len(r) > 1)]


def resolve_aliases(pairs):
    """alias -> (root, hops, cyclic)."""
    canon = dict(pairs)
    out = {}
    for a in canon:
        seen, cur, hops = {a}, canon[a], 1
        while cur in canon:
            if cur in seen:
                out[a] = (None, None, True)
                break
            seen.add(cur)
            cur, hops = canon[cur], hops + 1
        else:
            out[a] = (cur, hops, False)
    return out
