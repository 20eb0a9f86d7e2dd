"""Building blocks for the DuckDB statements that state what some jobs return.

These statements are written for DuckDB over the landed tables
(registered as views under their table names) and serve as independent
checks of the Spark plans.
"""

from __future__ import annotations

# Python's white-space class as an RE2 character class.
_WS = r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def strip(expr: str) -> str:
    """SQL: ``expr`` without leading or trailing white space (null stays null)."""
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def clean(expr: str) -> str:
    """SQL: stripped ``expr`` with null as ''."""
    return f"coalesce({strip(expr)}, '')"


def email_key(expr: str) -> str:
    """SQL: stripped, lower-cased ``expr``; null when blank."""
    return f"nullif(lower({clean(expr)}), '')"


def literal_json(expr: str) -> str:
    """SQL: a Python-literal cell as JSON text, for cells without quotes inside names."""
    return (f"replace(replace(replace(replace({expr}, '''', '\"'), ': None', ': null'), ': True', ': true'),"
            f" ': False', ': false')")


# The target study-site sets (last snapshot row per stripped study name wins).
SITE_SETS_CTE = f"""
site_cells AS (
    SELECT study, j, CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT'
                          AND coalesce(json_type(j, '$.data') = 'ARRAY', false) ELSE false END AS readable
    FROM (SELECT {clean('name__v')} AS study, {literal_json('sites__vr')} AS j,
                 row_number() OVER (PARTITION BY {clean('name__v')} ORDER BY snapshot_id DESC, row_idx DESC) AS rn
          FROM cdms_study) WHERE rn = 1),
site_sets AS (
    SELECT study, readable,
           CASE WHEN readable THEN coalesce(list_sort(list_distinct(list_filter(
               list_transform(json_extract_string(j, '$.data[*].name__v'), lambda x: {strip('x')}),
               lambda x: x IS NOT NULL AND x <> ''))), []) ELSE [] END AS sites
    FROM site_cells)"""
