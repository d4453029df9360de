"""Column names of the message log and which app types belong to which side."""

from __future__ import annotations

from dataclasses import dataclass

# Columns of the message log, as the chat service delivers them.
MESSAGE_ID = "messageId"
ORDER_ID = "orderId"
APP_TYPE = "senderAppType"
CUSTOMER_ID = "customerId"
FROM_ID = "fromId"
TO_ID = "toId"
COURIER_ID = "courierId"
OPENER_FLAG = "chatStartedByMessage"
ORDER_STAGE = "orderStage"
SENT_TIME = "messageSentTime"
INGESTED_AT = "ingestedAt"

# Columns added by enrichment.
SENT_SECONDS = "messageSentTimestamp"
YEAR = "year"
MONTH = "month"

# Columns of the orders feed.
CITY_CODE = "cityCode"

MESSAGE_COLUMNS = (
    MESSAGE_ID,
    ORDER_ID,
    APP_TYPE,
    CUSTOMER_ID,
    FROM_ID,
    TO_ID,
    COURIER_ID,
    OPENER_FLAG,
    ORDER_STAGE,
    SENT_TIME,
    INGESTED_AT,
)

# Order stages in the order an order moves through them.
STAGE_ORDER = ("PICKING_UP", "DELIVERING", "DELIVERED")


@dataclass(frozen=True)
class Sides:
    """Which exact ``senderAppType`` values count for the courier and the customer side.

    Matching is exact: case, white space and suffixes matter, so ``'COURIER APP'``
    counts for neither side.  The opener label is ``'courier'`` only for a courier
    app type and ``'customer'`` for everything else, NULL included.
    """

    courier: tuple[str, ...] = ("Courier App",)
    customer: tuple[str, ...] = ("Customer iOS",)


DEFAULT_SIDES = Sides()
