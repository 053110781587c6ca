"""Building blocks for the DuckDB SQL that states what a query returns.

The library's queries run on Spark; these strings let tests check them
against an independent engine over the same tables, registered as views
under their table names.
"""

from __future__ import annotations

# The eleven floating measures of the commune panel, in table order.
PANEL_MEASURES = ("total_population", "population_0_14", "population_65_plus",
                  "surface_area_km2", "gdp", "enrolled_students", "school_age_population",
                  "total_students", "total_teachers", "life_expectancy", "access_electricity")

# White space as trimmed by the library: ASCII, no-break and Unicode spaces.
_WS = (r"\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}"
       r"\x{205F}\x{3000}\x{001C}-\x{001F}")


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"


def clean(x: str) -> str:
    """Trimmed text, blank as null."""
    return f"nullif({trim(x)}, '')"


def key(x: str) -> str:
    """Trimmed, lower-cased text, blank as null."""
    return f"nullif(lower({trim(x)}), '')"


def div(a: str, b: str) -> str:
    return f"(({a})::DOUBLE / nullif(({b})::DOUBLE, 0))"


def round_even(x: str, places: int) -> str:
    s = 10 ** places
    return f"(round_even(({x}) * {s}, 0) / {s})"


def unpivot(table: str, measures=PANEL_MEASURES, value: str = "value") -> str:
    cols = ", ".join(measures)
    return f"(UNPIVOT {table} ON {cols} INTO NAME variable VALUE {value})"


VALID_YEAR = "year BETWEEN 1900 AND 2025"


def unpivot_all(source: str, measures=PANEL_MEASURES, value: str = "value") -> str:
    """Rows of ``source`` (a table or parenthesised query) unpivoted, nulls kept."""
    cols = ", ".join(measures)
    return f"(SELECT * FROM {source} UNPIVOT INCLUDE NULLS ({value} FOR variable IN ({cols})))"
