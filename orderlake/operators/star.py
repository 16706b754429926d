"""Star schema: dimensions with MD5 surrogate keys and line-grain facts.

Facts match customers and companies by name, trimmed and lower-cased.  Names
are not unique (namesakes), so each dimension is first reduced to one lookup
row per normalised name, the one with the lowest id; that keeps every fact at
exactly one row per staging line.  The lookups are aggregates of the
dimensions, so Spark's size-checked broadcast (or adaptive execution at run
time) decides how to join them; with a sort-merge join a hot customer is split
by adaptive skew-join handling.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import as_date_literal, norm_text, surrogate_key
from orderlake.operators.incremental import dedup_by_key, incremental_new_keys

DEFAULT_AS_OF = "2026-06-29"
DEFAULT_COMPANY = "Unknown Company"


def dim_customer(stg_customer: DataFrame) -> DataFrame:
    """One row per customer id with its surrogate key; territory and group defaulted."""
    one = dedup_by_key(stg_customer, "customer_id", [F.col("customer_name").asc_nulls_last()])
    return one.select(
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id",
        "customer_name",
        F.coalesce("territory", F.lit("N/A")).alias("territory"),
        "customer_type",
        F.coalesce("customer_group", F.lit("N/A")).alias("customer_group"),
        "customer_primary_address",
        "sales_team_name",
        "is_internal_customer",
        "email_id",
        "mobile_no",
    )


def dim_item(stg_item: DataFrame) -> DataFrame:
    """One row per item code with its surrogate key; category and country defaulted."""
    one = dedup_by_key(stg_item, "item_code", [F.col("item_name").asc_nulls_last()])
    return one.select(
        surrogate_key("item_code").alias("item_key"),
        "item_code",
        "item_name",
        "standard_rate",
        F.coalesce("asset_category", F.lit("N/A")).alias("asset_category"),
        F.coalesce("country_of_origin", F.lit("N/A")).alias("country_of_origin"),
        "customer_code",
        "owner",
        "warranty_period",
        "weight_uom",
        "weight_per_unit",
    )


def dim_company(stg_sales_order: DataFrame) -> DataFrame:
    """Distinct selling companies seen on order lines, with surrogate keys."""
    return (
        stg_sales_order.select("company")
        .distinct()
        .select(surrogate_key("company").alias("company_key"), "company")
    )


def dim_date_rows(dates: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Calendar attributes for a column ``date_value`` of distinct dates."""
    d = F.col("date_value")
    return dates.select(
        F.md5(F.date_format(d, "yyyy-MM-dd")).alias("date_key"),
        d.alias("date_value"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.lit("Y").alias("current_flag"),
        as_date_literal(as_of).alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
    )


def dim_date(
    stg_sales_order: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF, target: DataFrame | None = None
) -> DataFrame:
    """Date dimension over distinct order dates; an existing table only gains new keys."""
    dates = stg_sales_order.select(F.col("order_date").alias("date_value")).filter(
        F.col("date_value").isNotNull()
    ).distinct()
    return incremental_new_keys(target, dim_date_rows(dates, as_of), "date_key")


def customer_lookup(dim_cust: DataFrame) -> DataFrame:
    """One row per normalised customer name: the customer with the lowest id."""
    best = F.min(
        F.struct(
            "customer_id",
            "customer_key",
            "customer_name",
            "territory",
            "customer_type",
            "customer_group",
        )
    ).alias("c")
    return (
        dim_cust.filter(F.col("customer_name").isNotNull())
        .groupBy(norm_text("customer_name").alias("_cust_norm"))
        .agg(best)
        .select("_cust_norm", "c.*")
    )


def company_lookup(dim_comp: DataFrame) -> DataFrame:
    """One row per normalised company name: the lowest company text's key."""
    return (
        dim_comp.filter(F.col("company").isNotNull())
        .groupBy(norm_text("company").alias("_comp_norm"))
        .agg(F.min(F.struct("company", "company_key")).alias("c"))
        .select("_comp_norm", F.col("c.company_key").alias("company_key"))
    )


def fact_sales_order(
    stg: DataFrame,
    dim_cust: DataFrame,
    dim_itm: DataFrame,
    dim_comp: DataFrame,
    default_company: str = DEFAULT_COMPANY,
) -> DataFrame:
    """Order-line fact with dimension keys, zero-filled measures and text defaults."""
    cust = customer_lookup(dim_cust).select(
        "_cust_norm",
        F.col("customer_key"),
        F.col("customer_name").alias("_dim_customer_name"),
        "territory",
        "customer_type",
        "customer_group",
    )
    item = dim_itm.select("item_code", "item_key", F.col("item_name").alias("_dim_item_name"))
    comp = dim_comp.select(F.col("company").alias("_company"), "company_key")
    joined = (
        stg.withColumn("_cust_norm", norm_text("customer_name"))
        .join(cust, "_cust_norm", "left")
        .join(item, "item_code", "left")
        .join(comp, F.col("company") == F.col("_company"), "left")
    )
    zero = F.lit(0.0)
    return joined.select(
        F.md5(F.concat("sales_order_id", F.lit("-"), "item_code")).alias("fact_sales_key"),
        "sales_order_id",
        "line_no",
        "item_code",
        "customer_key",
        "item_key",
        "company_key",
        F.coalesce("_dim_customer_name", F.lit("Unknown Customer")).alias("customer_name"),
        "territory",
        "customer_type",
        "customer_group",
        F.coalesce("_dim_item_name", F.lit("Unknown Item")).alias("item_name"),
        "order_date",
        "delivery_date",
        F.coalesce("qty", zero).alias("qty"),
        F.coalesce("rate", zero).alias("rate"),
        F.coalesce("amount", zero).alias("amount"),
        F.coalesce("open_qty", zero).alias("open_qty"),
        F.coalesce("open_amount", zero).alias("open_amount"),
        F.col("status").alias("order_status"),
        "is_fully_delivered",
        "quotation_item",
        "warehouse",
        F.coalesce("_company", F.lit(default_company)).alias("company"),
    )


def fact_sales_invoice(
    stg: DataFrame, dim_cust: DataFrame, dim_comp: DataFrame, dim_itm: DataFrame
) -> DataFrame:
    """Invoice-line fact: customer, company and item keys plus a document key."""
    cust = customer_lookup(dim_cust).select("_cust_norm", "customer_key")
    comp = company_lookup(dim_comp)
    item = dim_itm.select(F.col("item_code").alias("_item_code"), "item_key")
    joined = (
        stg.withColumn("_cust_norm", norm_text("customer_name"))
        .withColumn("_comp_norm", norm_text("company"))
        .join(cust, "_cust_norm", "left")
        .join(comp, "_comp_norm", "left")
        .join(item, F.col("item_code") == F.col("_item_code"), "left")
    )
    ts_text = F.date_format("creation_ts", "yyyy-MM-dd HH:mm:ss")
    return joined.select(
        "sales_invoice_id",
        "line_no",
        "customer_key",
        "company_key",
        "item_key",
        "item_name",
        "item_code",
        "customer",
        "customer_name",
        "customer_group",
        "territory",
        "company",
        "posting_date",
        "due_date",
        "creation_ts",
        "posting_date_ts",
        "due_date_ts",
        "is_pos",
        "is_return",
        "docstatus",
        "status",
        "is_internal_customer",
        "is_discounted",
        "currency",
        "conversion_rate",
        "total_qty",
        "net_total",
        "grand_total",
        "rounded_total",
        "outstanding_amount",
        "paid_amount",
        "apply_discount_on",
        "discount_amount",
        "additional_discount_percentage",
        "customer_address",
        "shipping_address",
        "item_description",
        "item_rate",
        "item_qty",
        "item_amount",
        "remarks",
        "payment_amount",
        "batchid",
        "creationdate",
        F.md5(F.concat_ws("", "sales_invoice_id", F.coalesce(ts_text, F.lit("0")))).alias("sales_invoice_key"),
    )


def fact_quotation(
    stg: DataFrame,
    dim_itm: DataFrame,
    dim_cust: DataFrame,
    dim_comp: DataFrame,
    dim_dt: DataFrame,
) -> DataFrame:
    """Quotation-line fact with item attributes, customer, company and three date-role keys."""
    cust = customer_lookup(dim_cust).select("_cust_norm", "customer_key")
    comp = company_lookup(dim_comp)
    item = dim_itm.select(
        F.col("item_code").alias("_item_code"),
        "item_key",
        F.col("item_name").alias("dim_item_name"),
        "standard_rate",
        "asset_category",
        "country_of_origin",
        F.col("customer_code").alias("item_customer_code"),
        F.col("owner").alias("item_owner"),
        "warranty_period",
        F.col("weight_uom").alias("item_weight_uom"),
        F.col("weight_per_unit").alias("item_weight_per_unit"),
    )

    def role(name: str) -> DataFrame:
        return dim_dt.select(F.col("date_value").alias(f"_{name}_d"), F.col("date_key").alias(f"{name}_date_key"))

    joined = (
        stg.withColumn("_cust_norm", norm_text("customer_name"))
        .withColumn("_comp_norm", norm_text("company"))
        .withColumn("_creation_d", F.to_date("creation_ts"))
        .withColumn("_transaction_d", F.col("transaction_date"))
        .withColumn("_valid_till_d", F.col("valid_till"))
        .join(cust, "_cust_norm", "left")
        .join(comp, "_comp_norm", "left")
        .join(item, F.col("item_code") == F.col("_item_code"), "left")
        .join(role("creation"), "_creation_d", "left")
        .join(role("transaction"), "_transaction_d", "left")
        .join(role("valid_till"), "_valid_till_d", "left")
    )
    key = F.md5(
        F.concat(F.coalesce("quotation_id", F.lit("")), F.lit("|"), F.coalesce("item_code", F.lit("")))
    )
    return joined.select(
        key.alias("fact_quotation_item_key"),
        "quotation_id",
        "line_no",
        "customer_key",
        "customer_name",
        "territory",
        "customer_group",
        "company_key",
        "company",
        "creation_date_key",
        "transaction_date_key",
        "valid_till_date_key",
        "transaction_date",
        "valid_till",
        "status",
        "docstatus",
        "order_type",
        "currency",
        "conversion_rate",
        "total_qty",
        "net_total",
        "discount_amount",
        "additional_discount_percentage",
        "customer_address",
        "shipping_address",
        "item_code",
        "item_name",
        "item_description",
        "item_key",
        "dim_item_name",
        "standard_rate",
        "asset_category",
        "country_of_origin",
        "item_customer_code",
        "item_owner",
        "warranty_period",
        "item_weight_uom",
        "item_weight_per_unit",
        "creationdate",
        "batchid",
    )
