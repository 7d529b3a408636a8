"""Tokenisations that SQL can state (DuckDB dialect), used as test oracles.

White space is Unicode white space: the space separators plus tab, line
feed, vertical tab, form feed, carriage return and next line.
"""

_SPACE = r"\pZ\t\n\x0B\f\r\x{85}"

WHITESPACE_TOKENS_SQL = f"""
SELECT passage_id, CAST(i - 1 AS INTEGER) AS tok_idx, toks[i] AS token
FROM (SELECT passage_id, regexp_extract_all(text, '[^{_SPACE}]+') AS toks FROM passages) t,
     range(1, len(toks) + 1) r(i)
"""

WORDPUNCT_TOKENS_SQL = f"""
SELECT passage_id, CAST(i - 1 AS INTEGER) AS tok_idx, toks[i] AS token
FROM (SELECT passage_id, regexp_extract_all(text, '[\\pL\\p{{Nd}}_]+|[^\\pL\\p{{Nd}}_{_SPACE}]+') AS toks FROM passages) t,
     range(1, len(toks) + 1) r(i)
"""
