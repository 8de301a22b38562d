"""A plain-Python model of the screening rules, used as the brute-force expectation in tests.

It reads the Parquet tables with pyarrow, row by row, and applies the rules literally: Python's
``str.lower`` for the Unicode lowercase, ``in`` for literal substrings, ``json`` with duplicate
key and constant checks for payload validity, and a direct priority walk for policies.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import statistics
import sys
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from functools import lru_cache

import pyarrow.parquet as pq

sys.setrecursionlimit(10_000)


@lru_cache(maxsize=None)
def table(base: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def lc(s: str) -> str:
    return s.lower()


def hits(strings, terms, case_sensitive=False) -> bool:
    for s in strings:
        if s is None:
            continue
        v = s if case_sensitive else lc(s)
        if any(t in v for t in terms):
            return True
    return False


def args_values(args) -> list:
    return [v for _, v in (args or [])]


# --- plugins --------------------------------------------------------------------------------


def kind_cs(kind: str) -> bool:
    return kind.endswith("ExactGuard")


def kind_deep(kind: str) -> bool:
    return not (kind.endswith("ExactGuard") or kind.endswith("FoldFlatGuard"))


def valid_words(words) -> bool:
    return all(w is not None and w != "" for w in (words or []))


def norm_terms(words, cs: bool) -> list[str]:
    out = []
    for w in words or []:
        t = w if cs else lc(w)
        if t not in out:
            out.append(t)
    return out


def plugin(base: str, name: str) -> dict:
    return next(p for p in table(base, "guard_plugins") if p["name"] == name)


def list_terms(base: str, name: str, cs: bool | None = None) -> list[str]:
    p = plugin(base, name)
    return norm_terms(p["config"]["words"], kind_cs(p["kind"]) if cs is None else cs)


def priority(p) -> int:
    return 100 if p["priority"] is None else p["priority"]


def candidates(base: str, hook: str, include_disabled: bool = False) -> list[dict]:
    out = [p for p in table(base, "guard_plugins")
           if hook in (p["hooks"] or []) and valid_words(p["config"]["words"])
           and (include_disabled or p["mode"] != "disabled")]
    return sorted(out, key=lambda p: (priority(p), p["name"]))


def route_paths(base: str) -> dict[str, set]:
    out: dict[str, set] = defaultdict(set)
    for r in table(base, "guard_routes"):
        for n in r["plugins"] or []:
            out[n].add(r["path"])
    return out


def in_scope_request(p, req, paths) -> bool:
    conds = [c for c in (p["conditions"] or []) if c is not None]
    ok = not conds
    for c in conds:
        parts = [(c["prompts"], req["prompt_id"]), (c["server_ids"], req["server_id"]),
                 (c["tenant_ids"], req["tenant_id"])]
        if all((not ids) or (v is not None and v in ids) for ids, v in parts):
            ok = True
            break
    if ok and p["name"] in paths:
        ok = req["route"] is not None and req["route"] in paths[p["name"]]
    return ok


def in_scope_tool(p, call) -> bool:
    conds = [c for c in (p["conditions"] or []) if c is not None]
    if not conds:
        return True
    for c in conds:
        if c["prompts"] or c["tenant_ids"]:
            continue
        if not c["server_ids"] or (call["server_id"] is not None and call["server_id"] in c["server_ids"]):
            return True
    return False


def plugin_hit(p, strings) -> bool:
    cs = kind_cs(p["kind"])
    return hits(strings, norm_terms(p["config"]["words"], cs), cs)


def walk(plugins, scope, hit):
    blocked_by, perm = None, []
    for p in plugins:
        if scope(p) and hit(p):
            if p["mode"] == "permissive":
                perm.append(p["name"])
            else:
                blocked_by = p["name"]
                break
    return blocked_by, perm


def request_walks(base: str) -> dict[int, tuple]:
    plugins = candidates(base, "prompt_pre_fetch")
    paths = route_paths(base)
    out = {}
    for r in table(base, "prompt_requests"):
        vals = args_values(r["args"])
        out[r["request_id"]] = walk(plugins, lambda p: in_scope_request(p, r, paths),
                                    lambda p: plugin_hit(p, vals))
    return out


# --- tool calls -----------------------------------------------------------------------------


def tool_strings(args, deep=True) -> list:
    if args is None:
        return []
    out = [args["query"]]
    if not deep:
        return out
    out += [v for _, v in (args["filters"] or [])]
    opts = args["options"]
    if opts is not None:
        out.append(opts["lang"])
        out += list(opts["tags"] or [])
    for m in args["messages"] or []:
        if m is not None:
            out += [m["role"], m["content"]]
    for a in args["attachments"] or []:
        if a is not None:
            out += [a["file_name"], a["mime_type"], a["excerpt"]]
    return out


# --- JSON payloads --------------------------------------------------------------------------


class _Dup(ValueError):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(set(keys)) != len(keys):
        raise _Dup()
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def parse(payload):
    """(valid, value) of a payload text; (None, None) for a null payload."""
    if payload is None:
        return None, None
    try:
        return True, json.loads(payload, object_pairs_hook=_pairs, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return False, None


def deep_strings(v) -> list[str]:
    if isinstance(v, str):
        return [v]
    if isinstance(v, dict):
        return [s for x in v.values() for s in deep_strings(x)]
    if isinstance(v, list):
        return [s for x in v for s in deep_strings(x)]
    return []


def args_of(value):
    return value.get("args") if isinstance(value, dict) else None


# --- rounding and order statistics ----------------------------------------------------------


def round2(x: float) -> float:
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def p99_exclusive(xs: list[float]) -> float:
    if len(xs) == 1:
        return xs[0]
    return statistics.quantiles(xs, n=100, method="exclusive")[98]


def day(ts: dt.datetime) -> dt.date:
    return ts.astimezone(dt.timezone.utc).date()


def isclose(a, b) -> bool:
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
