"""Reference SQL (DuckDB dialect) for queries whose result SQL can state, keyed by query name.

The SQL itself lives beside each operator module; this collects it.
"""

from orderlake.operators.billing_sql import BILLING_SQL
from orderlake.operators.forecast_sql import FORECAST_SQL
from orderlake.operators.history_sql import HISTORY_SQL
from orderlake.operators.invoice_reports_sql import INVOICE_REPORTS_SQL, QUOTATION_REPORTS_SQL
from orderlake.operators.order_reports_sql import ORDER_REPORTS_SQL
from orderlake.operators.quality_sql import QUALITY_SQL
from orderlake.operators.sales_insights_sql import SALES_INSIGHTS_SQL
from orderlake.operators.star_sql import STAR_SQL

ORACLE_SQL: dict[str, str] = {
    **STAR_SQL,
    **ORDER_REPORTS_SQL,
    **INVOICE_REPORTS_SQL,
    **QUOTATION_REPORTS_SQL,
    **FORECAST_SQL,
    **QUALITY_SQL,
    **HISTORY_SQL,
    **BILLING_SQL,
    **SALES_INSIGHTS_SQL,
}
