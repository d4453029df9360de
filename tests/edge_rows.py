"""Hand-written chat rows covering the edge cases of the conversation metrics.

All ids, times and cities are made up for the tests.  Times are seconds after
T0 = 2020-12-31T23:50:00Z, so a message at +900 s falls in the next year.
"""

from __future__ import annotations

import datetime as dt

from parley import schemas

T0 = 1609458600
INGESTED = dt.datetime(2021, 1, 2, 3, 0, 0)


def iso(offset):
    if offset is None:
        return None
    return dt.datetime.fromtimestamp(T0 + offset, dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


# (messageId, orderId, senderAppType, fromId, flag, stage, seconds after T0)
EDGE_MESSAGES = [
    (1, 1, "Customer iOS", 11, True, "PICKING_UP", 0),
    (2, 1, "Customer iOS", 11, False, "PICKING_UP", 60),
    (3, 1, "Courier App", 21, False, "DELIVERING", 300),
    (4, 1, "Customer iOS", 11, False, "DELIVERED", 900),
    (5, 2, "Courier App", 22, True, "DELIVERING", 0),
    (6, 3, "Customer Android", 13, True, "PICKING_UP", 0),
    (7, 3, "Courier App", 23, False, "PICKING_UP", 120),
    (8, 4, "Courier App", 24, True, "DELIVERING", 0),
    (9, 4, "Customer iOS", 14, False, "DELIVERED", 0),
    (10, 5, "Courier App", 25, True, "PICKING_UP", 0),
    (11, 5, "Courier App", 26, False, "PICKING_UP", 30),
    (12, 5, "Customer iOS", 15, False, "DELIVERING", 200),
    (13, 6, "Customer iOS", 16, False, "PICKING_UP", 0),
    (14, 7, "Customer iOS", 17, True, "PICKING_UP", 0),
    (15, 7, "Courier App", 27, True, "DELIVERING", 45),
    (16, 8, "Customer iOS", 18, True, "DELIVERED", 0),
    (17, 10, "Courier App", 30, False, "PICKING_UP", 0),
    (18, 10, "Customer iOS", 20, True, "PICKING_UP", 10),
    (19, 11, "Customer iOS", 31, True, "DELIVERED", 0),
    (20, 12, "Customer iOS", 32, True, "PICKING_UP", 0),
    (21, 12, "Courier App", 42, False, "DELIVERED", None),
    (22, 12, "Courier App", 42, False, "DELIVERING", 50),
    (23, None, "Courier App", 43, True, "DELIVERED", 0),
]

EDGE_ORDERS = [
    (1, "BCN"), (2, "BCN"), (3, "MAD"), (4, "MAD"), (5, "VLC"), (6, "VLC"),
    (7, "BCN"), (9, "MAD"), (10, "VLC"), (11, "BCN"), (11, "MAD"), (12, "BCN"),
]


def _time_text(offset):
    # Message 21's time is deliberately unreadable.
    return "N/A" if offset is None else iso(offset)


def message_rows(rows=EDGE_MESSAGES):
    out = []
    for mid, order, app, sender, flag, stage, offset in rows:
        out.append(
            (mid, order, app, 100 + (order or 0), sender, 0, 200, flag, stage, _time_text(offset), INGESTED)
        )
    return out


def edge_messages(spark, rows=EDGE_MESSAGES):
    return spark.createDataFrame(message_rows(rows), schemas.MESSAGES)


def edge_orders(spark):
    return spark.createDataFrame(EDGE_ORDERS, schemas.ORDERS)


def _t(x):
    return None if x is None else T0 + x


# order, city, first courier, first customer, n courier, n customer, opener, started, delay, last, stage
EXPECTED_SUMMARY = [
    (1, "BCN", _t(300), _t(0), 1, 3, "customer", _t(0), 300, _t(900), "DELIVERED"),
    (2, "BCN", _t(0), None, 1, 0, "courier", _t(0), None, _t(0), "DELIVERING"),
    (3, "MAD", _t(120), None, 1, 0, "customer", _t(0), 120, _t(120), "PICKING_UP"),
    (4, "MAD", _t(0), _t(0), 1, 1, "courier", _t(0), 0, _t(0), "DELIVERED"),
    (5, "VLC", _t(0), _t(200), 2, 1, "courier", _t(0), 30, _t(200), "DELIVERING"),
    (7, "BCN", _t(45), _t(0), 1, 1, "courier", _t(0), 45, _t(45), "DELIVERING"),
    (7, "BCN", _t(45), _t(0), 1, 1, "customer", _t(0), 45, _t(45), "DELIVERING"),
    (10, "VLC", _t(0), _t(10), 1, 1, "customer", _t(0), 10, _t(10), "PICKING_UP"),
    (11, "BCN", None, _t(0), 0, 1, "customer", _t(0), None, _t(0), "DELIVERED"),
    (11, "MAD", None, _t(0), 0, 1, "customer", _t(0), None, _t(0), "DELIVERED"),
    (12, "BCN", _t(50), _t(0), 2, 1, "customer", _t(0), None, _t(50), "DELIVERING"),
]
