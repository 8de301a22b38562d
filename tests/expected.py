"""Brute-force expectations of the named jobs, computed row by row with the Python model."""

from __future__ import annotations

import re
import statistics
import unicodedata
from collections import Counter, defaultdict

import model as M
from model import table


def _counter(rows) -> Counter:
    from compare import _norm

    return Counter(tuple(_norm(x) for x in r) for r in rows)


def _distinct_requests(base):
    seen = {}
    for r in table(base, "prompt_requests"):
        seen.setdefault(r["request_id"], r)
    return seen


def _distinct_logs(base):
    seen = {}
    for r in table(base, "payload_log"):
        seen.setdefault(r["log_id"], r)
    return seen


def _payload_eval(base, payload):
    terms = M.list_terms(base, "wordlist_core")
    valid, value = M.parse(payload)
    if valid is None:
        return False, False, None, []
    if not valid:
        return True, None, None, None
    args = M.args_of(value)
    deep = M.deep_strings(args) if args is not None else []
    blocked_deep = M.hits(deep, terms)
    first = None
    if isinstance(args, dict):
        for k, v in args.items():
            if isinstance(v, str) and M.hits([v], terms):
                first = k
                break
    return False, blocked_deep, first, deep


def flag_json_flat(base):
    out = []
    for lid, r in _distinct_logs(base).items():
        invalid, _, first, _ = _payload_eval(base, r["payload"])
        out.append((lid, invalid, None if invalid else first is not None))
    return _counter(out)


def first_blocked_json_key(base):
    return _counter((lid, _payload_eval(base, r["payload"])[2])
                    for lid, r in _distinct_logs(base).items())


def screen_payload_log(base):
    out = []
    for r in table(base, "payload_log"):
        invalid, blocked, _, _ = _payload_eval(base, r["payload"])
        d = "invalid" if invalid else ("rejected" if blocked else "accepted")
        code = {"invalid": "invalid_payload", "rejected": "deny", "accepted": None}[d]
        out.append((r["log_id"], d, d == "accepted", code))
    return _counter(out)


def json_string_values(base):
    out = []
    for lid, r in _distinct_logs(base).items():
        valid, value = M.parse(r["payload"])
        if valid:
            args = M.args_of(value)
            out.append((lid, M.deep_strings(args) if args is not None else []))
    return _counter(out)


def payload_rejections_by_tenant(base):
    agg = defaultdict(lambda: [0, 0, 0])
    for lid, r in _distinct_logs(base).items():
        invalid, blocked, _, _ = _payload_eval(base, r["payload"])
        a = agg[r["tenant_id"]]
        a[0] += 1
        a[1] += bool(blocked) and not invalid
        a[2] += invalid
    return _counter((t, *v) for t, v in agg.items())


def case_mode_disagreements(base):
    exact = M.list_terms(base, "wordlist_unicode", cs=True)
    fold = M.list_terms(base, "wordlist_unicode", cs=False)
    out = []
    for rid, r in _distinct_requests(base).items():
        vals = M.args_values(r["args"])
        e, f = M.hits(vals, exact, True), M.hits(vals, fold, False)
        if e != f:
            out.append((rid, e, f))
    return _counter(out)


def enforce_gateway_plugins(base):
    walks = M.request_walks(base)
    return _counter((r["request_id"], *walks[r["request_id"]], walks[r["request_id"]][0] is None)
                    for r in table(base, "prompt_requests"))


def _verdicts(base):
    walks = M.request_walks(base)
    return {rid: (r, walks[rid]) for rid, r in _distinct_requests(base).items()}


def rejection_rate_by_tenant(base, key="tenant_id"):
    agg = defaultdict(lambda: [0, 0])
    for r, (blocked_by, _) in _verdicts(base).values():
        a = agg[r[key]]
        a[0] += 1
        a[1] += blocked_by is not None
    return _counter((k, n, rej, rej / n) for k, (n, rej) in agg.items())


def rejection_rate_by_prompt(base):
    return rejection_rate_by_tenant(base, "prompt_id")


def daily_rejections_by_route(base):
    agg = defaultdict(lambda: [0, 0])
    for r, (blocked_by, _) in _verdicts(base).values():
        a = agg[(M.day(r["received_at"]), r["route"])]
        a[0] += 1
        a[1] += blocked_by is not None
    return _counter((d, route, n, rej) for (d, route), (n, rej) in agg.items())


def top_blocked_prompts(base):
    c = Counter(r["prompt_id"] for r, (b, _) in _verdicts(base).values() if b is not None)
    ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    return _counter((i + 1, p, n) for i, (p, n) in enumerate(ranked))


def blocked_by_counts(base):
    agg = {}
    for r, (b, _) in _verdicts(base).values():
        if b is not None:
            n, first = agg.get(b, (0, None))
            ts = r["received_at"]
            agg[b] = (n + 1, ts if first is None or ts < first else first)
    return _counter((b, n, ts) for b, (n, ts) in agg.items())


def permissive_violation_report(base):
    return _counter((rid, r["received_at"], r["tenant_id"], r["prompt_id"], perm)
                    for rid, (r, (b, perm)) in _verdicts(base).items() if b is None and perm)


def tool_calls_after_rejection(base):
    v = _verdicts(base)
    out = []
    for c in table(base, "tool_invocations"):
        rid = c["request_id"]
        if rid is not None and rid in v and v[rid][1][0] is not None:
            delta = c["called_at"] - v[rid][0]["received_at"]
            secs = (delta.days * 86400 * 10**6 + delta.seconds * 10**6 + delta.microseconds) // 10**6
            out.append((c["invocation_id"], rid, c["tool_name"], c["called_at"], v[rid][1][0], secs))
    return _counter(out)


def _scoped(base):
    plugins = M.candidates(base, "prompt_pre_fetch")
    paths = M.route_paths(base)
    for rid, r in _distinct_requests(base).items():
        vals = M.args_values(r["args"])
        for p in plugins:
            if M.in_scope_request(p, r, paths):
                yield rid, r, p, M.plugin_hit(p, vals)


def policy_scope(base):
    return _counter((rid, p["name"], hit) for rid, _, p, hit in _scoped(base))


def policy_scope_counts(base):
    agg = {p["name"]: [0, 0] for p in M.candidates(base, "prompt_pre_fetch")}
    for _, _, p, hit in _scoped(base):
        agg[p["name"]][0] += 1
        agg[p["name"]][1] += hit
    return _counter((n, a, h) for n, (a, h) in agg.items())


def tenant_plugin_hits(base):
    c = Counter((r["tenant_id"], p["name"]) for _, r, p, hit in _scoped(base) if hit)
    return _counter((t, n, k) for (t, n), k in c.items())


def policy_mode(base):
    plugins = M.candidates(base, "prompt_pre_fetch")
    paths = M.route_paths(base)
    out = []
    for rid, r in _distinct_requests(base).items():
        vals = M.args_values(r["args"])
        hit = [p for p in plugins if M.in_scope_request(p, r, paths) and M.plugin_hit(p, vals)]
        enf = sorted(p["name"] for p in hit if p["mode"] != "permissive")
        perm = sorted(p["name"] for p in hit if p["mode"] == "permissive")
        out.append((rid, enf, perm, not enf))
    return _counter(out)


def _loadable(base):
    return [p for p in table(base, "guard_plugins") if M.valid_words(p["config"]["words"])]


def multi_list_matrix(base):
    out = []
    for rid, r in _distinct_requests(base).items():
        vals = M.args_values(r["args"])
        for p in _loadable(base):
            out.append((rid, p["name"], M.plugin_hit(p, vals)))
    return _counter(out)


def list_hit_counts(base):
    out = []
    reqs = _distinct_requests(base)
    for p in _loadable(base):
        rh = sum(M.plugin_hit(p, M.args_values(r["args"])) for r in reqs.values())
        th = sum(M.plugin_hit(p, M.tool_strings(c["arguments"], M.kind_deep(p["kind"])))
                 for c in table(base, "tool_invocations"))
        out.append((p["name"], rh, th))
    return _counter(out)


def enforce_tool_plugins(base):
    plugins = M.candidates(base, "tool_pre_invoke")
    out = []
    for c in table(base, "tool_invocations"):
        b, perm = M.walk(plugins, lambda p: M.in_scope_tool(p, c),
                         lambda p: M.plugin_hit(p, M.tool_strings(c["arguments"], M.kind_deep(p["kind"]))))
        out.append((c["invocation_id"], b, perm, b is None))
    return _counter(out)


def screen_tool_invocations(base):
    terms = M.list_terms(base, "wordlist_core")
    out = []
    for c in table(base, "tool_invocations"):
        b = M.hits(M.tool_strings(c["arguments"]), terms)
        viol = ("Prompt not allowed", "A deny word was found in the prompt", "deny", ()) if b else None
        out.append((c["invocation_id"], c["request_id"], not b, viol, "rejected" if b else "accepted"))
    return _counter(out)


def load_plugin_terms(base):
    out = []
    for p in _loadable(base):
        cs = M.kind_cs(p["kind"])
        seen = {}
        for i, w in enumerate(p["config"]["words"] or []):
            seen.setdefault(w if cs else M.lc(w), i)
        out += [(p["name"], pos, t, cs, M.kind_deep(p["kind"])) for t, pos in seen.items()]
    return _counter(out)


def load_check_configs(base):
    out = []
    for f in table(base, "check_configs"):
        for i, s in enumerate(f["sample_texts"] or []):
            s = s or {"name": None, "text": None, "should_block": None}
            out.append((f["config_file"], i, s["name"], s["text"], bool(s["should_block"]),
                        len(s["text"] or "")))
    return _counter(out)


def evaluate_check_configs(base):
    out = []
    for f in table(base, "check_configs"):
        for li, lst in enumerate(f["deny_word_lists"] or []):
            if lst is None or lst["words"] is None or not M.valid_words(lst["words"]):
                continue
            terms = [M.lc(w) for w in lst["words"]]
            for si, s in enumerate(f["sample_texts"] or []):
                s = s or {"name": None, "text": None, "should_block": None}
                exp = bool(s["should_block"])
                act = M.hits([s["text"]], terms)
                out.append((f["config_file"], li, lst["name"], si, s["name"], len(s["text"] or ""),
                            exp, act, exp == act))
    return _counter(out)


def _sample_stats(base):
    groups = defaultdict(list)
    for t in table(base, "screen_timings"):
        groups[(t["run_id"], t["config_file"], t["plugin_name"], t["sample_index"])].append(t["elapsed_us"])
    return {k: (M.round2(statistics.median(v)), M.round2(M.p99_exclusive(sorted(v))), v)
            for k, v in groups.items()}


def benchmark_latency_report(base):
    per = defaultdict(list)
    for (run, f, p, _), (med, p99, xs) in _sample_stats(base).items():
        per[(run, f, p)].append((med, p99, xs))
    rows = {}
    for k, items in per.items():
        from decimal import Decimal

        total = sum(Decimal(repr(x)) for _, _, xs in items for x in xs)
        rows[k] = (statistics.median([m for m, _, _ in items]),
                   statistics.median([q for _, q, _ in items]),
                   M.round2(float(total)))
    out = []
    for (run, f, p), (mom, mop, tot) in rows.items():
        base_row = rows.get((run, f, "python_scan"))
        if base_row is None:
            sp = None
        elif mom <= 0:
            sp = 0.0
        else:
            sp = base_row[0] / mom
        out.append((run, f, p, mom, mop, tot, sp))
    return _counter(out)


def latency_speedup_wide(base):
    rep = {(r[0], r[1], r[2]): r[3] for r in benchmark_latency_report(base).elements()}
    files = {(run, f) for run, f, _ in rep}
    out = []
    for run, f in files:
        b = rep.get((run, f, "python_scan"))
        row = [run, f, b]
        for v in ["regex_set", "aho_corasick", "double_array", "py_automaton"]:
            vu = rep.get((run, f, v))
            sp = None if b is None or vu is None else (0.0 if vu <= 0 else b / vu)
            row += [vu, sp]
        out.append(tuple(row))
    return _counter(out)


def latency_by_list_size(base):
    wc = {f["config_file"]: sum(len(l["words"] or []) for l in (f["deny_word_lists"] or []) if l)
          for f in table(base, "check_configs")}
    groups = defaultdict(list)
    for (run, f, p, _), (med, _, _) in _sample_stats(base).items():
        if f in wc:
            groups[(run, wc[f], p)].append((f, med))
    return _counter((run, w, p, len({f for f, _ in v}), len(v), statistics.median([m for _, m in v]))
                    for (run, w, p), v in groups.items())


def merge_request_verdicts(base):
    terms = M.list_terms(base, "wordlist_core")
    out = {}
    for r in table(base, "prompt_requests"):
        rid = r["request_id"]
        b = M.hits(M.args_values(r["args"]), terms)
        first = out[rid][6] if rid in out and out[rid][6] < r["ingested_at"] else r["ingested_at"]
        out[rid] = (rid, r["received_at"], r["prompt_id"], r["tenant_id"], not b,
                    "deny" if b else None, first)
    return _counter(out.values())


def screen_json_column(base):
    terms = [*M.list_terms(base, "wordlist_core"), "chat_default"]
    out = []
    for r in table(base, "payload_log"):
        valid, value = M.parse(r["payload"])
        if valid is False:
            out.append((r["log_id"], "invalid", False, "invalid_payload"))
            continue
        blocked = bool(valid) and M.hits(M.deep_strings(value), terms)
        out.append((r["log_id"], "rejected" if blocked else "accepted", not blocked, "deny" if blocked else None))
    return _counter(out)


def _screened_requests(base):
    terms = M.list_terms(base, "wordlist_core", False)
    for r in table(base, "prompt_requests"):
        b = M.hits(M.args_values(r["args"]), terms)
        viol = ("Prompt not allowed", "A deny word was found in the prompt", "deny", ()) if b else None
        args = None if r["args"] is None else dict(r["args"])
        yield *{**r, "args": args}.values(), not b, viol, "rejected" if b else "accepted"


def screen_prompt_requests(base):
    return _counter(_screened_requests(base))


def rejected_prompt_requests(base):
    return _counter(r for r in _screened_requests(base) if r[-1] == "rejected")


def retro_screen_added_terms(base):
    old, added = (M.list_terms(base, name, False) for name in ("wordlist_core", "wordlist_fraud"))
    calls = Counter(c["request_id"] for c in table(base, "tool_invocations"))
    out = []
    for rid, r in _distinct_requests(base).items():
        first = next((k for k, v in r["args"] or [] if M.hits([v], added)), None)
        if first is not None and not M.hits(M.args_values(r["args"]), old):
            out.append((rid, r["received_at"], r["tenant_id"], first, calls[rid]))
    return _counter(out)


def _lists(base):
    """(name, terms in compared form, exact case, deep) of every loadable list."""
    for p in _loadable(base):
        cs = M.kind_cs(p["kind"])
        yield p["name"], M.norm_terms(p["config"]["words"], cs), cs, M.kind_deep(p["kind"])


def _holding(rows, terms, cs):
    """term -> ids of the (id, strings) rows that hold it."""
    found = defaultdict(set)
    for key, strings in rows:
        text = "\0".join(s if cs else M.lc(s) for s in strings if s is not None)
        for t in terms:
            if t in text:
                found[t].add(key)
    return found


def _request_values(base):
    return [(i, M.args_values(r["args"])) for i, r in _distinct_requests(base).items()]


def term_hit_counts(base):
    requests = _request_values(base)
    calls = {deep: [(c["invocation_id"], M.tool_strings(c["arguments"], deep)) for c in table(base, "tool_invocations")]
             for deep in (False, True)}
    out = []
    for name, terms, cs, deep in _lists(base):
        in_requests, in_calls = _holding(requests, terms, cs), _holding(calls[deep], terms, cs)
        out += [(name, t, len(in_requests[t]), len(in_calls[t])) for t in terms]
    return _counter(out)


def shorten_word_lists(base):
    return _counter((name, t, min((x for x in terms if x in t and x != t), key=lambda x: (len(x), x), default=None))
                    for name, terms, _, _ in _lists(base) for t in terms)


def smallest_sufficient_lists(base):
    requests, out = _request_values(base), []
    for name, terms, cs, _ in _lists(base):
        left, step = _holding(requests, terms, cs), 0
        while any(left.values()):
            step += 1
            best = min(left, key=lambda t: (-len(left[t]), t))
            covered = set(left[best])
            out.append((name, step, best, len(covered)))
            left = {t: ids - covered for t, ids in left.items()}
    return _counter(out)


def screen_request_fields_by_plugin(base):
    plugins, paths = M.candidates(base, "prompt_pre_fetch"), M.route_paths(base)
    return _counter((i, p["name"], next((k for k, v in r["args"] or [] if M.plugin_hit(p, [v])), None))
                    for i, r in _distinct_requests(base).items() for p in plugins if M.in_scope_request(p, r, paths))


def screen_traffic_log(base):
    core = M.list_terms(base, "wordlist_core", cs=False)
    decided = lambda strings: "rejected" if M.hits(strings, core) else "accepted"
    out = [("prompt_requests", i, decided(values)) for i, values in _request_values(base)]
    out += [("tool_invocations", c["invocation_id"], decided(M.tool_strings(c["arguments"])))
            for c in table(base, "tool_invocations")]
    for i, r in _distinct_logs(base).items():
        valid, value = M.parse(r["payload"])
        out.append(("payload_log", i, "invalid" if valid is False else decided(M.deep_strings(value))))
    return _counter(out)


def _active_lists(base, hook=None):
    return [(p["name"], M.norm_terms(p["config"]["words"], M.kind_cs(p["kind"])), M.kind_cs(p["kind"]))
            for p in table(base, "guard_plugins") if p["mode"] != "disabled" and M.valid_words(p["config"]["words"])
            and (hook is None or hook in p["hooks"])]


def _starts(text, term):
    return [i for i in range(len(text)) if text.startswith(term, i)]


def _around(text, at, term):
    def in_word(c):
        return unicodedata.category(c)[0] in "LMN"

    start, end = at, at + len(term)
    while in_word(term[0]) and start and in_word(text[start - 1]):
        start -= 1
    while in_word(term[-1]) and end < len(text) and in_word(text[end]):
        end += 1
    return text[start:end]


def terms_inside_words(base):
    requests = {r["request_id"]: [v for v in M.args_values(r["args"]) if v is not None] for r in table(base, "prompt_requests")}
    found = defaultdict(set)
    for name, terms, cs in _active_lists(base):
        for key, values in requests.items():
            for text in values if cs else map(M.lc, values):
                for t in terms:
                    if t in text:
                        for at in _starts(text, t):
                            found[name, t, _around(text, at, t)].add(key)
    return _counter((*k, len(v)) for k, v in found.items() if k[1] != k[2])


def _bare(text):
    kept = [c for c in unicodedata.normalize("NFKD", text) if unicodedata.category(c) not in ("Mn", "Cf")]
    return re.sub("[\t-\r \x85\u1680\u2028\u2029]+", " ", "".join(kept).casefold())


def disguised_term_hits(base):
    requests = {r["request_id"]: [v for v in M.args_values(r["args"]) if v is not None] for r in table(base, "prompt_requests")}
    bare = {k: [_bare(v) for v in values] for k, values in requests.items()}
    out = []
    for name, terms, cs in _active_lists(base, "prompt_pre_fetch"):
        plain = {_bare(t) for t in terms} - {""}
        for key, values in requests.items():
            found = sorted(t for t in plain if any(t in v for v in bare[key]))
            if not cs and found and not M.hits(values, terms):
                out.append((key, name, found))
    return _counter(out)


def search_request_history(base):
    words = {M.lc(t) for _, terms, _ in _active_lists(base) for t in terms}
    out = []
    for key, r in _distinct_requests(base).items():
        for field, value in r["args"] or []:
            text = M.lc(value or "")
            out += [(key, M.day(r["received_at"]), field, t, len(_starts(text, t))) for t in words if t in text]
    return _counter(out)
