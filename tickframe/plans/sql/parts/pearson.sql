CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END
