"""Reference SQL (DuckDB dialect) for the quality rules, generated from the rule tables."""

from __future__ import annotations

from orderlake.operators.quality import NOT_NULL_RULES, UNIQUE_RULES
from orderlake.operators.star_sql import over_warehouse

NOT_NULL_ROWS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS check_name, "
    f"CAST(count_if({c} IS NULL) AS BIGINT) AS failures FROM {t}"
    for t, cols in NOT_NULL_RULES.items()
    for c in cols
)

UNIQUE_ROWS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{', '.join(cols)}' AS column_name, 'unique' AS check_name, "
    f"CAST(COUNT(*) AS BIGINT) AS failures FROM (SELECT {', '.join(cols)} FROM {t} "
    f"WHERE {' AND '.join(c + ' IS NOT NULL' for c in cols)} GROUP BY ALL HAVING COUNT(*) > 1)"
    for t, cols in UNIQUE_RULES.items()
)

QUALITY_SQL = {
    "quality_not_null": over_warehouse(NOT_NULL_ROWS),
    "quality_unique": over_warehouse(UNIQUE_ROWS),
    "quality_report": over_warehouse(
        f"SELECT *, failures = 0 AS passed FROM ({NOT_NULL_ROWS} UNION ALL {UNIQUE_ROWS})"
    ),
}
