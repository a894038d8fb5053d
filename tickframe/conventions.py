"""Market conventions and labels shared by all jobs."""

TRADING_DAYS = 252
BENCHMARK = "SPY"

# An absolute daily return above this threshold counts as a large move.
LARGE_MOVE_THRESHOLD = 0.03

# Levels per side in a published order book.
BOOK_DEPTH = 20

MINUTE, HOUR, DAY = TIMEFRAMES = ("1min", "1hour", "1day")
FUND_ASSET_CLASS = "etf"
ASSET_CLASSES = ("stock", FUND_ASSET_CLASS, "commodity", "crypto")

# Placeholder for a missing asset class or index membership.
UNKNOWN = "N/A"

# Values of the data_source column.
STOCK_VENDOR = "FMP"
CRYPTO_VENDOR = "Binance"

# Calendar days in each named lookback period.
PERIOD_DAYS = {"1M": 30, "3M": 90, "1Y": 365, "5Y": 1825}

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV = (*PRICE_COLUMNS, "volume")

# Key columns that identify a price series and an order book.
SERIES_KEY = ("symbol", "timeframe")
BOOK_KEY = ("exchange", "symbol")
