"""Exchange-rate payloads: JSON text decoded with Spark's VARIANT type.

A payload is the saved body of a rates request, e.g.
``{"success":true,"date":"2024-10-02","rates":{"EUR":1,"USD":1.08,...}}``
with rates quoted as units of each currency per 1 EUR.  Parsing to VARIANT
keeps the JSON value types, so a rate given as text is told apart from a
number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Currencies a usable snapshot must quote (besides EUR, the base).
REQUIRED_CURRENCIES = ("USD", "RUB", "KRW")
BASE_CURRENCY = "EUR"

#: Reasons a payload is unusable, in the order they are checked.
NOT_JSON = "not_json"
FAILED = "failed"
MISSING_CURRENCY = "missing_currency"
BAD_RATE = "bad_rate"

_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parsed(payload) -> Column:
    """The payload as VARIANT, NULL when it is not one valid JSON value.

    The parser stops after the first value, so text behind it would pass.  In
    an array the payload must be the only element, and in an object a field
    behind it must still be found; no text passes both."""
    text = _col(payload)
    alone = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$[1]", "variant").isNull()
    closed = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"payload":'), text, F.lit(',"end":1}'))), "$.end", "int") == 1
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    return F.when(listed & alone & closed, F.try_parse_json(text))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_number(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).rlike(_NUMERIC_TYPES), F.lit(False))


def field(v: Column, path: str) -> Column:
    """The VARIANT at a JSON path such as ``$.rates.USD`` (NULL if absent)."""
    return F.try_variant_get(v, path, "variant")


def succeeded(v: Column) -> Column:
    """``success`` is present and the JSON boolean ``true``."""
    s = field(v, "$.success")
    return F.coalesce(
        (F.schema_of_variant(s) == F.lit("BOOLEAN")) & F.try_variant_get(s, "$", "boolean"),
        F.lit(False))


def rate(v: Column, currency: str) -> Column:
    """The numeric rate of ``currency`` as a double, NULL if absent or not a number."""
    r = field(v, f"$.rates.{currency}")
    return F.when(is_number(r), F.try_variant_get(r, "$", "double"))


def failure_reason(v: Column) -> Column:
    """First failing check of a parsed payload, or NULL for a usable one."""
    missing = F.lit(False)
    non_positive = F.lit(False)
    for ccy in REQUIRED_CURRENCIES:
        missing = missing | rate(v, ccy).isNull()
        non_positive = non_positive | (F.coalesce(rate(v, ccy), F.lit(1.0)) <= F.lit(0.0))
    return (
        F.when(~is_object(v), F.lit(NOT_JSON))
        .when(~succeeded(v), F.lit(FAILED))
        .when(missing, F.lit(MISSING_CURRENCY))
        .when(non_positive, F.lit(BAD_RATE))
    )


def error_text(v: Column) -> Column:
    """The ``error`` value as JSON text, or ``'unknown'`` when absent."""
    return F.coalesce(F.to_json(field(v, "$.error")), F.lit("unknown"))


def rates_map(v: Column) -> Column:
    """``rates`` as MAP<STRING, VARIANT>, NULL when it is not an object."""
    r = field(v, "$.rates")
    return F.when(is_object(r), F.try_variant_get(r, "$", "map<string,variant>"))
