"""Plain-Python versions of the pipeline's rules, used to check the Spark jobs.

They process rows one at a time on the test machine and are only meant for
small inputs.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone

import numpy as np

TEXT_FIELDS = ["timestamp", "symbol", "side", "tickDirection", "trdType"]
FIELDS = ["timestamp", "symbol", "side", "size", "price", "tickDirection", "grossValue", "homeNotional", "foreignNotional", "trdType"]


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def parse_trade_text(text: str | None) -> dict:
    """The ten lower-case trade fields of one JSON text, by the documented rules."""
    out = {f.lower(): None for f in FIELDS}
    if text is None or text == "":
        return out
    try:
        obj = json.loads(text)
    except ValueError:
        return out
    if not isinstance(obj, dict):
        return out
    for f in TEXT_FIELDS:
        v = obj.get(f)
        out[f.lower()] = v if isinstance(v, str) else None
    v = obj.get("size")
    out["size"] = v if _is_int(v) and -(2**31) <= v < 2**31 else None
    v = obj.get("grossValue")
    out["grossvalue"] = v if _is_int(v) and -(2**63) <= v < 2**63 else None
    for f in ["price", "homeNotional", "foreignNotional"]:
        v = obj.get(f)
        out[f.lower()] = float(np.float32(v)) if (_is_int(v) or isinstance(v, float)) else None
    return out


def parse_message_bytes(value: bytes | None) -> dict:
    text = None if value is None else bytes(value).decode("utf-8", errors="replace")
    return parse_trade_text(text)


_ET = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?")


def event_time(ts: str | None) -> datetime | None:
    """Trade timestamp text as an aware UTC instant, or None."""
    if ts is None:
        return None
    t = ts.strip(" ")
    if not _ET.fullmatch(t):
        return None
    t = t.replace(" ", "T", 1)
    if t.endswith("Z"):
        t = t[:-1] + "+00:00"
    if not re.search(r"[+-]\d{2}:\d{2}$", t):
        t += "+00:00"
    try:
        return datetime.fromisoformat(t).astimezone(timezone.utc)
    except ValueError:
        return None


def window_rollup(rows: list[tuple], lateness: timedelta = timedelta(hours=1)) -> set[tuple]:
    """Emitted windows for rows ``(arrival_key, timestamp, symbol, size)``.

    Rows with equal arrival keys arrive together.  Returns
    ``{(symbol, window_start, num_transactions, total_volume)}``.
    """
    rows = sorted(rows, key=lambda r: r[0])
    latest = None
    acc: dict[tuple, list] = {}
    i = 0
    while i < len(rows):
        j = i
        while j < len(rows) and rows[j][0] == rows[i][0]:
            j += 1
        group = rows[i:j]
        seen = latest
        for _, ts, symbol, size in group:
            et = event_time(ts)
            if et is None:
                continue
            if seen is not None and et < seen - lateness:
                continue
            start = et.replace(minute=0, second=0, microsecond=0)
            a = acc.setdefault((symbol, start), [0, None])
            a[0] += 1
            if size is not None:
                a[1] = (a[1] or 0) + size
        for _, ts, _, _ in group:
            et = event_time(ts)
            if et is not None and (latest is None or et > latest):
                latest = et
        i = j
    if latest is None:
        return set()
    return {(s, w, n, v) for (s, w), (n, v) in acc.items() if w + timedelta(hours=1) + lateness <= latest}
