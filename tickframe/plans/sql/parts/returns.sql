SELECT *, $daily_return AS r FROM $daily
