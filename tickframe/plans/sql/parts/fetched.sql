WITH lists AS (
    SELECT response_id, symbol, timeframe, endpoint,
           json_extract(CASE WHEN endpoint = 'daily_envelope' THEN document -> 'historical' ELSE document END, '$[*]')
               AS bars
    FROM $responses
    WHERE status_code = 200 AND endpoint IN ('daily_envelope', 'eod_list', 'intraday_list', 'klines')
),
named AS (
    SELECT * REPLACE (
        CASE WHEN endpoint <> 'klines' THEN bar
             ELSE json_object('millis', bar -> 0, 'open', bar -> 1, 'high', bar -> 2, 'low', bar -> 3,
                              'close', bar -> 4, 'volume', bar -> 5) END AS bar
    )
    FROM (SELECT * EXCLUDE (bars), unnest(bars) AS bar, generate_subscripts(bars, 1) - 1 AS place FROM lists)
)
SELECT response_id, CAST(place AS INTEGER) AS "position", symbol, timeframe, endpoint,
       coalesce($date(bar ->> 'date'), CAST(epoch_ms($integer(bar ->> 'millis')) AS TIMESTAMPTZ)) AS ts,
       $number(bar ->> 'open') AS open, $number(bar ->> 'high') AS high, $number(bar ->> 'low') AS low,
       $number(bar ->> 'close') AS close, $number(bar ->> 'volume') AS volume,
       $number(bar ->> 'adjClose') AS adj_close, $number(bar ->> 'vwap') AS vwap,
       $number(bar ->> 'change') AS change, $number(bar ->> 'changePercent') AS change_percent
FROM named
