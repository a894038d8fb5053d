"""Report on the data stored by the batch and streaming jobs, using only the warehouse."""

from __future__ import annotations

from tickframe.jobs.outcome import Outcome
from tickframe.storage.warehouse import Warehouse
from tickframe.views import register_views

STORED_SERIES_SQL = """
    SELECT dataset, symbol, feed, count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts,
           count(DISTINCT date(ts)) AS days, count_if(price IS NULL) AS unpriced,
           max_by(price, struct(ts, event_no)) AS last_price
    FROM (
        SELECT 'bars' AS dataset, symbol, timeframe AS feed, ts, close AS price, 0L AS event_no FROM bars
        UNION ALL
        SELECT 'quotes', symbol, exchange, ts, mid_price, event_no FROM quotes
    )
    GROUP BY dataset, symbol, feed
"""


def report_status(warehouse: Warehouse) -> Outcome:
    """Report the time range and last price of every stored bar and quote series. No input tables are read."""
    register_views(warehouse.spark, warehouse=warehouse)
    return Outcome(warehouse.spark.sql(STORED_SERIES_SQL))
