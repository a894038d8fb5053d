"""Cross-symbol models. Spark aggregates the data into fixed-size summaries, which are used to fit on the driver."""
