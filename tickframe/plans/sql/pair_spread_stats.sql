SELECT * FROM $spreads
