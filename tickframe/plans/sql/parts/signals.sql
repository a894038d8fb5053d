SELECT * FROM $spreads WHERE correlation > 0.7 AND abs(z_score) > 1.5 AND half_life < 30
