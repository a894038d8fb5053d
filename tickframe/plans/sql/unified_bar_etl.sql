SELECT * FROM $listed_bars
