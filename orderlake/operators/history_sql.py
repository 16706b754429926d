"""Reference SQL (DuckDB dialect) for batch choice and company history."""

from __future__ import annotations

_BATCH_PICK_PART = """SELECT '{t}' AS source_table, rule, b.batchid, b.creationdate, CAST(b.row_count AS BIGINT) AS row_count FROM (
    SELECT 'time' AS rule, batchid FROM (SELECT batchid FROM {t} WHERE islatest ORDER BY creationdate DESC, batchid DESC LIMIT 1)
    UNION ALL
    SELECT 'id' AS rule, MAX(batchid) FROM {t} WHERE islatest HAVING COUNT(*) > 0
) p JOIN (SELECT batchid, creationdate, COUNT(*) AS row_count FROM {t} GROUP BY ALL) b ON p.batchid = b.batchid"""

LATEST_BATCH_PICK_SQL = " UNION ALL ".join(
    _BATCH_PICK_PART.format(t=t) for t in ["customer_docs", "item_docs", "order_docs", "invoice_docs", "quotation_docs"]
)

SNAPSHOT_COMPANY_HISTORY_SQL = """
SELECT company, first_modified, first_modified AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to FROM (
    SELECT company, m AS first_modified FROM (
        SELECT trim(company, ' ') AS company, creationdate, batchid, MIN(try_cast(modified AS TIMESTAMP)) AS m
        FROM order_docs WHERE trim(company, ' ') IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY company ORDER BY creationdate, batchid) = 1)
"""

HISTORY_SQL = {
    "latest_batch_pick": LATEST_BATCH_PICK_SQL,
    "snapshot_company_history": SNAPSHOT_COMPANY_HISTORY_SQL,
}
