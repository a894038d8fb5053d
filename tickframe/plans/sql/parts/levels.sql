list_transform(
    list_filter(
        coalesce(json_extract(CASE WHEN @ = 'bid' THEN bids ELSE asks END, '$[*]'), []),
        lambda unit: exchange <> 'upbit' OR coalesce(TRY_CAST(unit ->> (@ || '_price') AS DOUBLE) <> 0,
                                                     (unit ->> (@ || '_price')) IS NOT NULL)
    ).list_transform(
        lambda unit: CASE exchange WHEN 'upbit' THEN [unit ->> (@ || '_price'), unit ->> (@ || '_size')]
                                   WHEN 'coinone' THEN [unit ->> 'price', unit ->> 'qty']
                                   ELSE [unit ->> 0, unit ->> 1] END
    ),
    lambda level: {'price': $number(level[1]), 'size': $number(level[2])}
)
