SELECT *, $daily_return AS r FROM $fund_daily
