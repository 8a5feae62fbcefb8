"""Plain-Python models of the warehouse jobs for the tests."""

from __future__ import annotations

import datetime as dt
import json
import re


def image(text):
    """A JSON object text as ``{field: value text}`` (strings unquoted, JSON null as None)."""
    if text is None:
        return {}
    try:
        obj = json.loads(text)
        written = json.loads(text, parse_float=str, parse_int=str)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for k, v in obj.items():
        if v is None:
            out[k] = None
        elif isinstance(v, str):
            out[k] = v
        elif isinstance(v, bool):
            out[k] = "true" if v else "false"
        elif isinstance(v, (dict, list)):
            out[k] = json.dumps(v, separators=(",", ":"))
        else:
            out[k] = written[k]
    return out


def normalize(rows):
    out = []
    for r in rows:
        parts = r["topic"].split(".")
        out.append({"database": parts[1] if len(parts) > 1 else None, "table_name": parts[2] if len(parts) > 2 else None,
                    "type": "insert" if r["op"] == "create" else r["op"], "before": image(r["before"]) or {},
                    "after": image(r["after"]) or {}, "ts_ms": r["ts_ms"]})
    return out


def rules(norm):
    best = {}
    for n in norm:
        if n["database"] == "shop_config" and n["table_name"] == "table_process":
            a = n["after"]
            k = (a.get("source_table"), a.get("operate_type"))
            key = (n["ts_ms"], json.dumps(a, sort_keys=True))
            if k not in best or key > best[k][0]:
                best[k] = (key, a)
    return {k: v[1] for k, v in best.items()}


def routed(norm):
    rs = rules(norm)
    out = []
    for n in norm:
        if n["database"] != "shop" or n["type"] == "delete":
            continue
        r = rs.get((n["table_name"], n["type"]))
        if r is None:
            continue
        cols = [c.strip() for c in (r.get("sink_columns") or "").split(",")]
        out.append((r.get("sink_type"), r.get("sink_table"), n["type"], n["ts_ms"],
                    {k: v for k, v in n["after"].items() if k in cols}, r.get("sink_pk") or "id"))
    return out


def dimensions(norm):
    best = {}
    for sink_type, table, _, ts, data, pk in routed(norm):
        if sink_type != "hbase" or data.get(pk) is None:
            continue
        for col, val in data.items():
            k = (table, data[pk], col)
            key = (ts, val is not None, val or "")
            if k not in best or key > best[k][0]:
                best[k] = (key, val)
    return {k: v[1] for k, v in best.items()}


def good_docs(lines):
    out = []
    for i, line in enumerate(lines):
        if line is None or not re.match(r"^\s*\{", line):
            continue
        try:
            obj = json.loads(line)
        except ValueError:
            continue
        if isinstance(obj, dict):
            out.append((i, line, obj))
    return out


def repaired(lines):
    docs = good_docs(lines)
    first = {}
    for i, line, obj in docs:
        c = obj.get("common") or {}
        if c.get("is_new") == "1":
            k = c.get("mid")
            key = (obj.get("ts"), line, i)
            if k not in first or key < first[k]:
                first[k] = key
    out = []
    for i, line, obj in docs:
        c = obj.get("common") or {}
        flag = c.get("is_new")
        if flag == "1":
            flag = "1" if first[c.get("mid")][2] == i else "0"
        out.append((c.get("mid"), obj.get("ts"), flag, line))
    return out


def split_rows(lines):
    flags = {}
    for (mid, ts, flag, line), (i, _, obj) in zip(repaired(lines), good_docs(lines)):
        flags[i] = flag
    out = []
    for i, line, obj in good_docs(lines):
        c = obj.get("common") or {}
        base = (c.get("mid"), c.get("uid"), flags[i], obj.get("ts"))
        if obj.get("start") is not None:
            out.append(("start",) + base + (None, None, None, None, None, None))
        elif obj.get("page") is not None:
            p = obj["page"]
            out.append(("page",) + base + (p.get("page_id"), p.get("last_page_id"), p.get("item"), p.get("item_type"),
                                           p.get("during_time"), None))
            for d in obj.get("displays") or []:
                out.append(("display",) + base + (p.get("page_id"), None, d.get("item"),
                                                  d.get("item_type"), None, d.get("order")))
    return out


def tokens(items, dictionary):
    words = {w.lower() for w in dictionary}
    out = []
    for item in items:
        low = item.lower()
        for m in re.finditer(r"[^\W_]+", low):
            run, base = m.group(0), m.start()
            for s in range(len(run)):
                for e in range(s + 1, len(run) + 1):
                    if run[s:e] in words:
                        out.append((item, run[s:e], base + s))
    return sorted(out)


def utc(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
