"""Per-session CSV export against a plain Python decode of the page log."""

import datetime as dt
import json

from eventloom import catalog as c

LO = (dt.date(2024, 1, 1) - dt.date(1970, 1, 1)).days * 86_400 * 10**9
HI = (dt.date(2024, 1, 3) - dt.date(1970, 1, 1)).days * 86_400 * 10**9


def _records(body):
    t = body.strip(" \t\r\n")
    try:
        lit = json.loads(t) if t.startswith('"') else None
    except ValueError:
        lit = None
    if isinstance(lit, str):
        t = lit
    elif len(t) >= 2 and t[0] == '"' and t[-1] == '"':
        t = t[1:-1]
    try:
        obj = json.loads(t)
        data = json.loads(obj["data"]) if isinstance(obj, dict) and isinstance(obj.get("data"), str) else None
    except ValueError:
        return None
    if not isinstance(data, list) or not all(isinstance(x, dict) for x in data):
        return None
    return data


def _ns(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and v.isascii() and v.isdigit():
        return int(v)
    return None


def _field(v):
    if v is None:
        s = ""
    elif isinstance(v, str):
        s = v
    else:
        s = json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return '"' + s.replace('"', '""') + '"' if any(ch in s for ch in ',"\r\n') else s


def expected_lines(pages):
    by_label = {}
    for p in sorted(pages, key=lambda r: r["fetched_at"]):
        by_label.setdefault(p["label"], []).append(p)
    out = []
    for label, rows in by_label.items():
        bounded = [r for r in rows if r["created_after"] is not None or r["created_before"] is not None]
        if not bounded:
            continue
        lo = max(r["created_after"] for r in bounded if r["created_after"] is not None)
        hi = max(r["created_before"] for r in bounded if r["created_before"] is not None)
        content = {}
        for r in rows:
            if r["status"] == 200 and r["page_number"] not in content:
                recs = _records(r["body"])
                if recs is not None:
                    content[r["page_number"]] = recs
        recs, page = [], 0
        while page in content and content[page]:
            recs += content[page]
            page += 1
        if page not in content:
            continue
        keep = [x for x in recs if _ns(x.get("created_at")) is not None
                and max(lo, LO) <= _ns(x["created_at"]) < min(hi, HI)]
        if not keep:
            continue
        header = list(keep[0])
        out.append((label, 0, ",".join(_field(k) for k in header)))
        n = 0
        for x in keep:
            if any(k not in header for k in x):
                continue
            n += 1
            out.append((label, n, ",".join(_field(x.get(k)) for k in header)))
    return out


def test_export_lines_match_python(spark, sf001):
    pages = [r.asDict() for r in c.read(spark, sf001, "feed_pages").collect()]
    got = sorted(tuple(r) for r in c.feed_range_csv_export(spark, sf001).collect())
    assert got == sorted(expected_lines(pages))
