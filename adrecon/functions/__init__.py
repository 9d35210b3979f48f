"""Column expressions shared by the operators; all are Spark built-ins."""

from adrecon.functions.columns import (
    days_in_month,
    enum_text,
    is_search_campaign,
    month_label,
    parse_date,
    parse_long,
    parse_money,
    report_file_name,
    utc_date,
)
from adrecon.functions.pricing import delivered_cost, unpriced_reason

__all__ = [
    "days_in_month",
    "delivered_cost",
    "enum_text",
    "is_search_campaign",
    "month_label",
    "parse_date",
    "parse_long",
    "parse_money",
    "report_file_name",
    "unpriced_reason",
    "utc_date",
]
