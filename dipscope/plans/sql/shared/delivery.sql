-- The archived CSV delivery: each file's header, and each data line with its outcome and values.
split_lines AS (
    SELECT file_name, line_no,
        line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        CASE WHEN regexp_full_match(line || ',', '(("([^"\r\n]|"")*"|[^",\r\n]*),)+') THEN [
            if(field LIKE '"%', replace(field[2:-3], '""', '"'), field[:-2])
            FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),')
        ] END AS fields
    FROM sales_csv_lines
    WHERE line <> ''
),
headers AS (
    SELECT file_name, fields AS names,
        coalesce(list_sort(fields) = [
            'category', 'cost', 'date', 'product_name', 'region', 'revenue', 'shift', 'store_id',
            'unit_price', 'units_sold', 'week'
        ], false) AS good
    FROM split_lines
    WHERE is_header
),
typed_lines AS (
    SELECT file_name, line_no, good, fields,
        try_cast(regexp_extract(v['date'], '\A\d{4}-\d\d-\d\d\z') AS DATE) AS date,
        v['week'] AS week, v['region'] AS region, v['store_id'] AS store_id,
        v['category'] AS category, v['product_name'] AS product_name, v['shift'] AS shift,
        try_cast(regexp_extract(v['units_sold'], '\A-?\d+\z') AS BIGINT) AS units_sold,
        try_cast(regexp_extract(v['unit_price'], '\A-?\d+(\.\d\d?)?\z') AS DECIMAL(10, 2))
            AS unit_price,
        try_cast(regexp_extract(v['revenue'], '\A-?\d+(\.\d\d?)?\z') AS DECIMAL(18, 2)) AS revenue,
        try_cast(regexp_extract(v['cost'], '\A-?\d+(\.\d\d?)?\z') AS DECIMAL(18, 2)) AS cost
    FROM (
        SELECT *, CASE WHEN good AND len(fields) = 11 THEN map(names, fields) END AS v
        FROM split_lines JOIN headers USING (file_name)
        WHERE NOT is_header
    )
),
data_lines AS (
    SELECT * EXCLUDE (good, fields),
        CASE
            WHEN NOT good THEN 'bad_header'
            WHEN len(fields) IS DISTINCT FROM 11 THEN 'malformed'
            WHEN list_contains(fields, '') THEN 'missing_value'
            WHEN date IS NULL OR year(date) < 1 THEN 'bad_date'
            WHEN units_sold IS NULL OR unit_price IS NULL OR revenue IS NULL OR cost IS NULL
                THEN 'bad_number'
            ELSE 'loaded'
        END AS outcome
    FROM typed_lines
),
good_lines AS (SELECT * FROM data_lines WHERE outcome = 'loaded'),
good_files AS (
    SELECT file_name FROM headers WHERE good
    EXCEPT SELECT file_name FROM data_lines WHERE outcome <> 'loaded'
)
