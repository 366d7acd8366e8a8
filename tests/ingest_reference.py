"""Plain-Python typing of raw JSON lines, one line at a time.

The brute-force statement of the load rules that the Spark ingest job is
tested against.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re

INT_RANGE = {"integer": (-2**31, 2**31 - 1), "long": (-2**63, 2**63 - 1)}


class Bad(Exception):
    pass


def _scalar(val, ftype):
    if val is None:
        return None
    if ftype in ("integer", "long"):
        lo, hi = INT_RANGE[ftype]
        if isinstance(val, bool):
            raise Bad
        if isinstance(val, int):
            out = val
        elif isinstance(val, float):
            out = int(val)
        elif isinstance(val, str) and re.fullmatch(r"[+-]?[0-9]+", val):
            out = int(val)
        else:
            raise Bad
        if not lo <= out <= hi:
            raise Bad
        return out
    if ftype == "double":
        if isinstance(val, bool):
            raise Bad
        if isinstance(val, (int, float)):
            return float(val)
        if isinstance(val, str) and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", val):
            return float(val)
        raise Bad
    if ftype == "date":
        if isinstance(val, str):
            if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)", val):
                return dt.datetime.fromisoformat(val).astimezone(dt.timezone.utc)
            if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", val):
                return dt.datetime.fromisoformat(val + "T00:00:00+00:00")
            raise Bad
        if isinstance(val, int) and not isinstance(val, bool):
            try:
                return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=val)
            except OverflowError:
                raise Bad from None
        raise Bad
    if ftype in ("text", "keyword", "completion"):
        if isinstance(val, str):
            return val
        raise Bad
    if ftype == "boolean":
        if isinstance(val, bool):
            return val
        raise Bad
    raise ValueError(ftype)


def type_line(body: dict, fields: dict, type_policy: str):
    """fields: path -> (type, multi, dynamic). Returns (values, bad paths,
    strict paths, unmapped dict)."""
    values, bad, strict, found = {}, [], [], {}
    top = {p: f for p, f in fields.items() if "." not in p}
    for path, (ftype, multi, dyn) in top.items():
        val = body.get(path)
        children = {p.split(".", 1)[1]: f for p, f in fields.items() if p.startswith(path + ".")}

        def one(v):
            if ftype in ("object", "nested"):
                if v is None:
                    return None
                if not isinstance(v, dict):
                    bad.append(path)
                    return None
                out = {}
                for leaf, (ct, _, _) in children.items():
                    try:
                        out[leaf] = _scalar(v.get(leaf), ct)
                    except Bad:
                        bad.append(f"{path}.{leaf}")
                        out[leaf] = None
                return out
            try:
                return _scalar(v, ftype)
            except Bad:
                bad.append(path)
                return None

        if val is None:
            values[path] = None
        elif multi:
            values[path] = [one(v) for v in val] if isinstance(val, list) else [one(val)]
        else:
            values[path] = one(val)
        if ftype in ("object", "nested"):
            policy = dyn or type_policy
            for inner in val if isinstance(val, list) else [val]:
                for k, x in inner.items() if isinstance(inner, dict) else ():
                    if k not in children:
                        if policy == "strict":
                            strict.append(f"{path}.{k}")
                        else:
                            found.setdefault(f"{path}.{k}", []).append(x)
    for k, x in body.items():
        if k not in top:
            if type_policy == "strict":
                strict.append(k)
            else:
                found.setdefault(k, []).insert(0, x)
    # a key met more than once keeps all its values
    return values, bad, strict, {k: x[0] if len(x) == 1 else x for k, x in found.items()}


def load(lines: list[dict], types: dict, fields: dict):
    """lines: raw_docs rows; types: (index, type) -> dynamic; fields: (index,
    type) -> {path: (type, multi, dynamic)}. Returns (documents by key, rejects
    by receipt_id)."""
    seen, rejects, accepted = set(), {}, {}
    for r in lines:
        if r["receipt_id"] in seen:
            continue
        seen.add(r["receipt_id"])
        pair = (r["index_name"], r["doc_type"])
        if pair not in types:
            rejects[r["receipt_id"]] = ("unknown_type", None)
            continue
        try:
            body = json.loads(r["body"]) if r["body"] is not None else None
        except ValueError:
            body = None
        if not isinstance(body, dict):
            rejects[r["receipt_id"]] = ("malformed", None)
            continue
        values, bad, strict, unmapped = type_line(body, fields[pair], types[pair] or "false")
        if bad:
            rejects[r["receipt_id"]] = ("bad_value", min(bad))
            continue
        if strict:
            rejects[r["receipt_id"]] = ("strict_unknown", min(strict))
            continue
        doc_id = r["doc_id"] or hashlib.sha256(f"receipt:{r['receipt_id']}".encode()).hexdigest()[:20]
        key = (r["index_name"], r["doc_type"], doc_id)
        cand = (r["received_at"], r["receipt_id"], values, unmapped)
        if key not in accepted or cand[:2] > accepted[key][:2]:
            accepted[key] = cand
    return accepted, rejects
