"""Independent DuckDB statements for jobs whose result plain SQL can state exactly.

Each statement reads the gateway tables as views named after them and returns the same columns
as its job. They are used by the tests to check the Spark jobs. DuckDB's ``lower`` differs from
Spark's full Unicode lowercase in two ways: it maps 'İ' to a bare 'i' (Spark: 'i' plus U+0307)
and it never produces a final sigma. The first is patched below (``_lc``); jobs whose lists hold
Greek capitals (the unicode list, and jobs that apply every list) have no statement here.
"""

from __future__ import annotations


def _lc(expr: str) -> str:
    """Spark-compatible lowercase of ``expr`` for text without a final capital sigma."""
    return f"lower(replace({expr}, chr(304), 'i' || chr(775)))"


def _list(name: str, alias: str = "tl", fold: bool = True) -> str:
    """A one-row relation ``alias(terms)`` holding the words of plugin ``name``."""
    words = f"list_transform(config.words, lambda w: {_lc('w')})" if fold else "config.words"
    return f"(SELECT {words} AS terms FROM guard_plugins WHERE name = '{name}') AS {alias}"


def _round2(expr: str) -> str:
    """Half-up rounding to 2 places of a double's shortest decimal form."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)"


def _hit(text_lc: str, terms: str) -> str:
    return f"coalesce(len(list_filter({terms}, lambda t: contains({text_lc}, t))) > 0, false)"


def _any_hit(strings: str, terms: str, fold: bool = True) -> str:
    s = _lc("s") if fold else "s"
    return (f"coalesce(len(list_filter(coalesce({strings}, []), "
            f"lambda s: {_hit(s, terms)})) > 0, false)")


_TOOL_STRINGS = (
    "coalesce([arguments.query], []) || coalesce(map_values(arguments.filters), []) || "
    "coalesce([arguments.options.lang], []) || coalesce(arguments.options.tags, []) || "
    "coalesce(flatten(list_transform(arguments.messages, lambda m: [m.role, m.content])), []) || "
    "coalesce(flatten(list_transform(arguments.attachments, "
    "lambda a: [a.file_name, a.mime_type, a.excerpt])), [])"
)

_DAY = "(DATE '1970-01-01' + CAST(floor(epoch_us({c}) / 86400000000) AS INTEGER))"

# Requests whose text argument holds a term of the legal list, both sides lowercased.
TEXT_FLAGS_SQL = f"""
SELECT request_id, bool_or({_hit(_lc("args['text']"), 'tl.terms')}) AS blocked
FROM prompt_requests, {_list('wordlist_legal')} GROUP BY request_id
"""

# The same, comparing exact case with the words as given.
TEXT_FLAGS_EXACT_SQL = f"""
SELECT request_id, bool_or({_hit("args['text']", 'tl.terms')}) AS blocked
FROM prompt_requests, {_list('wordlist_legal', fold=False)} GROUP BY request_id
"""

_FIRST_CORE = f"""
SELECT request_id,
       map_keys(args)[list_position(
           list_transform(map_values(args), lambda v: {_hit(_lc('v'), 'tl.terms')}),
           true)] AS first_blocked_field
FROM prompt_requests, {_list('wordlist_core')}
"""

# First argument key, in sent order, whose value holds a core-list term.
FIRST_BLOCKED_FIELD_SQL = f"""
SELECT request_id, min(first_blocked_field) AS first_blocked_field FROM ({_FIRST_CORE}) GROUP BY request_id
"""

# Distinct requests per first blocked argument key.
FIRST_BLOCKED_FIELD_COUNTS_SQL = f"""
SELECT first_blocked_field AS field, count(DISTINCT request_id) AS requests
FROM ({_FIRST_CORE}) WHERE first_blocked_field IS NOT NULL GROUP BY 1
"""

# Exact-case screen of every argument with the legal list as given.
EXACT_CASE_FIELDS_SQL = f"""
WITH f AS (
  SELECT request_id, min(map_keys(args)[list_position(
      list_transform(map_values(args),
                     lambda v: {_hit('v', 'tl.terms')}), true)]) AS k
  FROM prompt_requests, {_list('wordlist_legal', fold=False)} GROUP BY request_id)
SELECT request_id, k IS NOT NULL AS blocked, k AS first_blocked_field,
       k IS NULL AS continue_processing, CASE WHEN k IS NOT NULL THEN 'deny' END AS code
FROM f
"""

# Requests holding any term of the bulk list in any argument value.
LARGE_LIST_FLAGS_SQL = f"""
SELECT request_id, bool_or({_any_hit('map_values(args)', 'tl.terms')}) AS blocked
FROM prompt_requests, {_list('wordlist_bulk')} GROUP BY request_id
"""

# Late deliveries per UTC day of receipt, with core-list rejections among them.
LATE_ARRIVALS_SQL = f"""
WITH d AS (
  SELECT {_DAY.format(c='received_at')} AS day,
         epoch_us(ingested_at) - epoch_us(received_at) AS delay_us,
         {_any_hit('map_values(args)', 'tl.terms')} AS rejected
  FROM prompt_requests, {_list('wordlist_core')})
SELECT day, count(*) AS deliveries, count_if(delay_us > 3600000000) AS late,
       count_if(delay_us > 3600000000 AND rejected) AS late_rejected,
       CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY day
"""

# Deliveries, distinct requests and repeated requests per UTC day of receipt.
REDELIVERIES_SQL = f"""
WITH r AS (SELECT request_id, count(*) AS n, min(received_at) AS received_at
           FROM prompt_requests GROUP BY request_id)
SELECT {_DAY.format(c='received_at')} AS day, CAST(sum(n) AS BIGINT) AS deliveries,
       count(*) AS requests, count_if(n > 1) AS redelivered,
       CAST(sum(n) AS BIGINT) - count(*) AS extra_rows
FROM r GROUP BY 1
"""

# Tool calls flagged by the top-level query only and by every string of the arguments.
TOOL_FLAT_DEEP_SQL = f"""
SELECT invocation_id,
       {_any_hit('[arguments.query]', 'tl.terms')} AS blocked_flat,
       {_any_hit(_TOOL_STRINGS, 'tl.terms')} AS blocked_deep
FROM tool_invocations, {_list('wordlist_core')}
"""

# Deep screen of every tool call against the bulk list.
TOOL_LARGE_LIST_SQL = f"""
SELECT invocation_id, tool_name, {_any_hit(_TOOL_STRINGS, 'tl.terms')} AS blocked
FROM tool_invocations, {_list('wordlist_bulk')}
"""

# Calls and deep-screen rejections per tool.
TOOL_REJECTIONS_SQL = f"""
WITH c AS (SELECT tool_name, {_any_hit(_TOOL_STRINGS, 'tl.terms')} AS rejected
           FROM tool_invocations, {_list('wordlist_core')})
SELECT tool_name, count(*) AS calls, count_if(rejected) AS rejected,
       count_if(rejected) / count(*) AS rejected_share
FROM c GROUP BY tool_name
"""

# Per request found in the tool calls: the request's verdict and its rejected calls.
REQUEST_TOOL_REJECTIONS_SQL = f"""
WITH c AS (SELECT request_id, count(*) AS tool_calls,
                  count_if({_any_hit(_TOOL_STRINGS, 'tl.terms')}) AS tool_calls_rejected
           FROM tool_invocations, {_list('wordlist_core')}
           WHERE request_id IS NOT NULL GROUP BY request_id),
     r AS (SELECT request_id,
                  bool_or({_any_hit('map_values(args)', 'tl.terms')}) AS prompt_rejected
           FROM prompt_requests, {_list('wordlist_core')} GROUP BY request_id)
SELECT c.request_id, r.prompt_rejected, c.tool_calls, c.tool_calls_rejected
FROM c LEFT JOIN r USING (request_id)
"""

_CHECK_LISTS = f"""
WITH e AS (SELECT config_file, deny_word_lists, sample_texts,
                  unnest(range(len(deny_word_lists))) AS li FROM check_configs),
     l AS (SELECT config_file, sample_texts, li, deny_word_lists[li + 1] AS lst FROM e),
     v AS (SELECT * FROM l WHERE lst IS NOT NULL AND lst.words IS NOT NULL
             AND len(list_filter(lst.words, lambda w: w IS NULL OR w = '')) = 0),
     j AS (SELECT config_file, CAST(li AS INTEGER) AS list_index, lst.name AS list_name,
                  list_transform(coalesce(sample_texts, []), lambda s: struct_pack(
                      e := coalesce(s.should_block, false),
                      a := coalesce(len(list_filter(lst.words,
                              lambda w: contains({_lc('s.text')}, {_lc('w')}))) > 0, false))) AS r
           FROM v)
"""

# Samples and label disagreements per check file and loadable list.
EVAL_MISMATCHES_SQL = _CHECK_LISTS + """
SELECT config_file, list_index, list_name, CAST(len(r) AS BIGINT) AS samples,
       CAST(len(list_filter(r, lambda x: x.a <> x.e)) AS BIGINT) AS mismatches
FROM j
"""

# Confusion counts per check file and loadable list.
EVAL_CONFUSION_SQL = _CHECK_LISTS + """
SELECT config_file, list_index, list_name,
       CAST(len(list_filter(r, lambda x: x.a AND x.e)) AS BIGINT) AS tp,
       CAST(len(list_filter(r, lambda x: x.a AND NOT x.e)) AS BIGINT) AS fp,
       CAST(len(list_filter(r, lambda x: NOT x.a AND x.e)) AS BIGINT) AS fn,
       CAST(len(list_filter(r, lambda x: NOT x.a AND NOT x.e)) AS BIGINT) AS tn
FROM j
"""

# Per check file: words, combinations and text length range and floored mean.
CORPUS_PROFILE_SQL = """
WITH f AS (
  SELECT config_file,
         coalesce(list_sum(list_transform(deny_word_lists,
                  lambda l: coalesce(len(l.words), 0))), 0) AS word_count,
         coalesce(len(deny_word_lists), 0) AS n_lists,
         coalesce(len(sample_texts), 0) AS n_samples,
         list_transform(coalesce(sample_texts, []),
                        lambda s: coalesce(length(s.text), 0)) AS lens
  FROM check_configs)
SELECT config_file, CAST(word_count AS BIGINT) AS word_count,
       CAST(n_lists * n_samples AS BIGINT) AS combinations,
       CASE WHEN n_samples > 0 THEN CAST(list_min(lens) AS INTEGER) END AS min_length,
       CASE WHEN n_samples > 0 THEN CAST(list_max(lens) AS INTEGER) END AS max_length,
       CASE WHEN n_samples > 0 THEN CAST(list_sum(lens) // n_samples AS BIGINT) END AS mean_length
FROM f
"""

# Per check file: unloadable lists, missing labels, repeated names and empty texts.
CHECK_VALIDATION_SQL = """
WITH f AS (
  SELECT config_file, coalesce(deny_word_lists, []) AS ls, coalesce(sample_texts, []) AS ss
  FROM check_configs),
n AS (
  SELECT config_file, count(*) AS repeated FROM (
    SELECT config_file, s.name AS name FROM (SELECT config_file, unnest(ss) AS s FROM f)
    WHERE s.name IS NOT NULL GROUP BY config_file, s.name HAVING count(*) > 1)
  GROUP BY config_file)
SELECT f.config_file, CAST(len(ls) AS BIGINT) AS lists,
       CAST(len(list_filter(ls, lambda l: l IS NULL OR l.words IS NULL OR
            len(list_filter(l.words, lambda w: w IS NULL OR w = '')) > 0)) AS BIGINT) AS invalid_lists,
       CAST(len(ss) AS BIGINT) AS samples,
       CAST(len(list_filter(ss, lambda s: s IS NULL OR s.should_block IS NULL)) AS BIGINT) AS null_labels,
       CAST(coalesce(n.repeated, 0) AS BIGINT) AS repeated_names,
       CAST(len(list_filter(ss, lambda s: s IS NULL OR s.text IS NULL OR s.text = '')) AS BIGINT)
           AS empty_texts,
       len(list_filter(ls, lambda l: l IS NULL OR l.words IS NULL OR
            len(list_filter(l.words, lambda w: w IS NULL OR w = '')) > 0)) = 0
       AND len(list_filter(ss, lambda s: s IS NULL OR s.text IS NULL OR s.text = '')) = 0 AS valid
FROM f LEFT JOIN n USING (config_file)
"""

# Per run, check file, variant and sample: median, exclusive p99, mean, min, total.
LATENCY_SUMMARY_SQL = f"""
WITH g AS (
  SELECT run_id, config_file, plugin_name, sample_index, min(sample_name) AS sample_name,
         count(*) AS calls, list_sort(list(elapsed_us)) AS x,
         sum(CAST(elapsed_us AS DECIMAL(18, 3))) AS tot
  FROM screen_timings GROUP BY ALL),
k AS (SELECT *, greatest(1, least((99 * (calls + 1)) // 100, calls - 1)) AS j FROM g)
SELECT run_id, config_file, plugin_name, sample_index, sample_name, calls,
       {_round2("(x[(calls + 1) // 2] + x[(calls + 2) // 2]) / 2")} AS median_us,
       {_round2("CASE WHEN calls = 1 THEN x[1] ELSE (x[j] * (100 - (99 * (calls + 1) - 100 * j))"
                " + x[j + 1] * (99 * (calls + 1) - 100 * j)) / 100 END")} AS p99_us,
       CAST(round(tot / calls, 2) AS DOUBLE) AS mean_us,
       {_round2("x[1]")} AS min_us,
       CAST(round(tot, 2) AS DOUBLE) AS total_us
FROM k
"""

# Per plugin: raw, null, empty and distinct normalised terms, and whether the list loads.
TERMS_VALIDATION_SQL = f"""
SELECT name AS list_name, kind,
       CAST(coalesce(len(config.words), 0) AS BIGINT) AS raw_terms,
       CAST(coalesce(len(list_filter(config.words, lambda w: w IS NULL)), 0) AS BIGINT) AS null_terms,
       CAST(coalesce(len(list_filter(config.words, lambda w: w = '')), 0) AS BIGINT) AS empty_terms,
       CAST(coalesce(len(list_distinct(list_transform(
            list_filter(config.words, lambda w: w IS NOT NULL AND w <> ''),
            lambda w: CASE WHEN suffix(kind, 'ExactGuard') THEN w ELSE {_lc('w')} END))), 0)
            AS BIGINT) AS distinct_terms,
       coalesce(len(list_filter(config.words, lambda w: w IS NULL OR w = '')), 0) = 0 AS valid
FROM guard_plugins
"""

# Per route: the ordered walk of candidate prompt-hook plugins and the unknown names listed.
ROUTE_BINDINGS_SQL = """
WITH c AS (
  SELECT name, coalesce(priority, 100) AS pr FROM guard_plugins
  WHERE list_contains(hooks, 'prompt_pre_fetch') AND mode <> 'disabled'
    AND coalesce(len(list_filter(config.words, lambda w: w IS NULL OR w = '')), 0) = 0),
b AS (SELECT DISTINCT unnest(plugins) AS name FROM guard_routes),
w AS (
  SELECT r.path, list(c.name ORDER BY c.pr, c.name) AS walk
  FROM guard_routes r JOIN c ON list_contains(r.plugins, c.name) OR c.name NOT IN (SELECT name FROM b)
  GROUP BY r.path),
u AS (
  SELECT path, list(DISTINCT n ORDER BY n) AS unknown FROM (
    SELECT path, unnest(plugins) AS n FROM guard_routes)
  WHERE n NOT IN (SELECT name FROM guard_plugins) GROUP BY path)
SELECT r.path, coalesce(w.walk, []) AS walk, coalesce(u.unknown, []) AS unknown
FROM guard_routes r LEFT JOIN w USING (path) LEFT JOIN u USING (path)
"""


def oracle_statements() -> dict[str, str]:
    """Job name -> DuckDB statement returning that job's columns."""
    return {
        "flag_text": TEXT_FLAGS_SQL,
        "flag_text_case_sensitive": TEXT_FLAGS_EXACT_SQL,
        "first_blocked_field": FIRST_BLOCKED_FIELD_SQL,
        "first_blocked_field_counts": FIRST_BLOCKED_FIELD_COUNTS_SQL,
        "screen_exact_case_fields": EXACT_CASE_FIELDS_SQL,
        "flag_large_list": LARGE_LIST_FLAGS_SQL,
        "late_arrival_counts": LATE_ARRIVALS_SQL,
        "redelivery_counts": REDELIVERIES_SQL,
        "flag_tool_arguments_flat": TOOL_FLAT_DEEP_SQL,
        "flag_large_list_tools": TOOL_LARGE_LIST_SQL,
        "tool_rejections_by_tool": TOOL_REJECTIONS_SQL,
        "request_tool_rejections": REQUEST_TOOL_REJECTIONS_SQL,
        "eval_mismatches": EVAL_MISMATCHES_SQL,
        "eval_confusion_counts": EVAL_CONFUSION_SQL,
        "corpus_profile": CORPUS_PROFILE_SQL,
        "check_config_validation": CHECK_VALIDATION_SQL,
        "terms_validation_report": TERMS_VALIDATION_SQL,
        "route_plugin_bindings": ROUTE_BINDINGS_SQL,
    }
