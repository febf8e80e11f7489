"""Plain-Python statements of the ingestion rules, used as test oracles.

Strict JSON comes from the standard library parser with NaN/Infinity rejected;
everything else is a direct reading of the rules.
"""

from __future__ import annotations

import json


def _reject_constant(name):
    raise ValueError(f"non-standard JSON constant {name}")


def strict_loads(text):
    return json.loads(text, parse_constant=_reject_constant)


def _as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def parse_manifest(body):
    """(valid, open, entries) where entries is a list of (name, url) or None."""
    try:
        v = strict_loads(body)
    except Exception:
        return False, False, None
    if isinstance(v, dict):
        v = [v]
    if not isinstance(v, list) or any(not isinstance(e, dict) and e is not None for e in v):
        return False, False, None
    is_open = any(isinstance(e, dict) and any(k in e and e[k] is not None and not isinstance(e[k], str)
                                              for k in ("name", "url")) for e in v)
    entries = [(_as_text(e.get("name")), _as_text(e.get("url"))) if isinstance(e, dict) else (None, None)
               for e in v]
    return True, is_open, entries


def parse_payload(body):
    """(status, [(title, selftext)...])."""
    if body is None:
        return "download_failed", []
    try:
        v = strict_loads(body)
    except Exception:
        return "parse_failed", []
    if not isinstance(v, dict):
        return "parse_failed", []
    data = v.get("data")
    if data is None:
        return "ok", []
    if not isinstance(data, dict):
        return "parse_failed", []
    children = data.get("children")
    if children is None:
        return "ok", []
    if not isinstance(children, list):
        return "parse_failed", []
    posts = []
    for c in children:
        if not isinstance(c, dict) or not isinstance(c.get("data"), dict):
            return "parse_failed", []
        d = c["data"]
        t, s = d.get("title"), d.get("selftext")
        if any(isinstance(x, bool) or not isinstance(x, (str, int, float)) for x in (t, s)):
            return "parse_failed", []
        posts.append((_as_text(t), _as_text(s)))
    return "ok", posts


def utf16_len(s: str) -> int:
    return len(s.encode("utf-16-le")) // 2


def is_kept(title, selftext) -> bool:
    return (title is not None and title != "" and selftext is not None
            and any(ord(ch) > 0x20 for ch in selftext))
