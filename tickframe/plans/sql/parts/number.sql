CASE WHEN regexp_full_match(@, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(@ AS DOUBLE))
     THEN TRY_CAST(@ AS DOUBLE) END
