"""Which side wrote a message, by its exact sender app type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parley.config import APP_TYPE, DEFAULT_SIDES, Sides


def _in(values: tuple[str, ...]) -> Column:
    app = F.col(APP_TYPE)
    if len(values) == 1:
        return app == F.lit(values[0])
    return app.isin(*values)


def is_courier(sides: Sides = DEFAULT_SIDES) -> Column:
    """True for an exact courier app type, false otherwise (NULL app type gives false)."""
    return F.coalesce(_in(sides.courier), F.lit(False))


def is_customer(sides: Sides = DEFAULT_SIDES) -> Column:
    """True for an exact customer app type, false otherwise (NULL app type gives false)."""
    return F.coalesce(_in(sides.customer), F.lit(False))


def opener_label(sides: Sides = DEFAULT_SIDES) -> Column:
    """``'courier'`` for a courier app type, ``'customer'`` for anything else, NULL included."""
    return F.when(is_courier(sides), F.lit("courier")).otherwise(F.lit("customer"))


def side_label(sides: Sides = DEFAULT_SIDES) -> Column:
    """``'courier'``, ``'customer'`` or ``'other'`` (unknown app types and NULL)."""
    return (
        F.when(is_courier(sides), F.lit("courier"))
        .when(is_customer(sides), F.lit("customer"))
        .otherwise(F.lit("other"))
    )
