list_transform(
    regexp_extract_all(',' || @, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda cell: CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
)
