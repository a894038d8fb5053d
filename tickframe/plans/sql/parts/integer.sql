CASE WHEN regexp_full_match(@, '[+-]?\d+') THEN TRY_CAST(@ AS BIGINT) END
