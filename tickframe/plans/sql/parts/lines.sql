WITH split AS (SELECT path, regexp_split_to_array(content, '\r?\n') AS texts FROM bar_files),
numbered AS (
    SELECT path, $cells(texts[1]) AS header, unnest(texts) AS text, generate_subscripts(texts, 1) AS line FROM split
),
bound AS (
    SELECT path, line, string_split(string_split(path, '/')[-1], '_') AS tokens,
           map(header, list_resize($cells(text), len(header), '')) AS cell
    FROM numbered
    WHERE line > 1 AND text <> ''
)
SELECT *, $date(cell['date']) AS ts, $number(cell['open']) AS open, $number(cell['high']) AS high,
       $number(cell['low']) AS low, $number(cell['close']) AS close, $number(cell['volume']) AS volume,
       list_bool_and(list_transform(
           ['open', 'high', 'low', 'close', 'volume'], lambda name: cell[name] = '' OR $number(cell[name]) IS NOT NULL
       )) AS numbers_sound
FROM bound
