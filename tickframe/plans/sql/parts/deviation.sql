CASE WHEN count(@) > 1 THEN CASE WHEN min(@) < max(@) THEN stddev_samp(@) ELSE 0 END END
