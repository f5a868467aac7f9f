"""Native Column expressions shared by batch and streaming jobs."""

from shoplens.functions.clicks import (
    click_columns,
    click_date,
    event_time,
    int_or_null,
    is_blank_line,
    line_fields,
    lookup_field,
    strip_one_cr,
    trimmed,
    user_key,
)
from shoplens.functions.urls import url_domain, url_product, url_product_type, url_tokens

__all__ = [
    "click_columns",
    "click_date",
    "event_time",
    "int_or_null",
    "is_blank_line",
    "line_fields",
    "lookup_field",
    "strip_one_cr",
    "trimmed",
    "user_key",
    "url_domain",
    "url_product",
    "url_product_type",
    "url_tokens",
]
