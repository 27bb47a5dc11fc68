"""SQL subqueries and expressions shared by the query modules."""

_NAN_TO_NULL = """REPLACE (
    if(isnan(sales), NULL, sales) AS sales,
    if(isnan(discount), NULL, discount) AS discount,
    if(isnan(profit), NULL, profit) AS profit)"""

PARSED_DATE = r"""(CASE
    WHEN order_date LIKE '%/0000' OR order_date LIKE '0000-%' THEN NULL
    WHEN regexp_full_match(order_date, '\d{1,2}/\d{1,2}/\d{4}')
        THEN try_strptime(order_date, '%m/%d/%Y')
    WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}')
        THEN try_strptime(order_date, '%Y-%m-%d')
END)::DATE"""
CALENDAR_COLUMNS = """day(order_date)::INT AS day, month(order_date)::INT AS month,
    monthname(order_date) AS month_name, quarter(order_date)::INT AS quarter,
    year(order_date)::INT AS year"""
MARGIN = "CASE WHEN sales > 0 THEN profit / sales * 100 ELSE 0 END"
HAS_IDS = "order_id IS NOT NULL AND product_id IS NOT NULL AND customer_id IS NOT NULL"
IS_VALID = f"{HAS_IDS} AND sales >= 0 AND discount BETWEEN 0 AND 1"
WITHIN_LENGTH_LIMITS = """coalesce(greatest(
    length(rtrim(city, ' ')) - 100,
    length(rtrim(category, ' ')) - 50, length(rtrim(sub_category, ' ')) - 50,
    length(rtrim(country, ' ')) - 50, length(rtrim(state, ' ')) - 50,
    length(rtrim(order_id, ' ')) - 20, length(rtrim(ship_mode, ' ')) - 20,
    length(rtrim(customer_id, ' ')) - 20, length(rtrim(region, ' ')) - 20,
    length(rtrim(product_id, ' ')) - 20), 0) <= 0"""

RAW_LINES = f"(SELECT * {_NAN_TO_NULL} FROM order_lines)"
DATED_LINES = f"(SELECT * REPLACE ({PARSED_DATE} AS order_date) FROM {RAW_LINES})"
STORED_FACTS = f"(SELECT * {_NAN_TO_NULL} FROM fact_sales)"
STAGED_ROWS = f"(SELECT * {_NAN_TO_NULL} FROM staged_facts)"

SALES_LINES = f"""(
    SELECT row_id, customer_id, order_id, ship_mode, product_id, category, sub_category,
           d.order_date, year, month, month_name, quarter, country, city, state, region,
           sales, quantity, discount, profit, {MARGIN} AS profit_margin_pct
    FROM {STORED_FACTS}
    JOIN dimension_order USING (order_id)
    JOIN dimension_product USING (product_id)
    JOIN dimension_date d USING (date_id)
    JOIN dimension_location USING (location_id))"""

IN_SLICE = """(coalesce(len(years), 0) = 0 OR list_contains(years, year))
    AND (coalesce(len(categories), 0) = 0 OR list_contains(categories, category))
    AND (coalesce(len(regions), 0) = 0 OR list_contains(regions, region))"""

HAS_INPUTS = """NOT isnan(discount) AND quantity IS NOT NULL AND NOT isnan(sales)
    AND category IS NOT NULL AND sub_category IS NOT NULL
    AND ship_mode IS NOT NULL AND region IS NOT NULL"""
MODEL_ROWS = f"""(
    SELECT row_id, discount, quantity, sales, category, sub_category, ship_mode, region,
           CASE WHEN profit >= 0 THEN 1 ELSE 0 END AS is_profit
    FROM {SALES_LINES}
    WHERE {HAS_INPUTS})"""

_CSV_FIELD = """("(?:[^"]|"")*"|[^",][^,]*|)"""
_DECIMAL = r"'^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'"
UPLOAD_LINES = rf"""(
    WITH texts AS (
        SELECT DISTINCT upload_id,
               [line FOR line IN regexp_split_to_array(csv_data, '\r?\n') IF line <> ''] AS lines
        FROM csv_uploads),
    lines AS (
        SELECT upload_id, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line
        FROM texts)
    SELECT upload_id, record_no,
           CASE WHEN regexp_full_match(line || ',', '({_CSV_FIELD},)+') THEN [
               nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
               FOR f IN regexp_extract_all(line || ',', '{_CSV_FIELD},', 1)]
           END AS fields
    FROM lines)"""
UPLOAD_RECORDS = rf"""(
    WITH split AS (
        SELECT * REPLACE (if(len(fields) = 15, fields, NULL) AS fields) FROM {UPLOAD_LINES}),
    bound AS (
        SELECT upload_id, r.record_no, h.fields AS header,
               CASE WHEN NOT coalesce(list_has_all(h.fields, [
                        'Order ID', 'Order Date', 'Ship Mode', 'Customer ID', 'Country', 'City',
                        'State', 'Region', 'Product ID', 'Category', 'Sub-Category', 'Sales',
                        'Quantity', 'Discount', 'Profit']), false) THEN 'bad_header'
                    WHEN r.fields IS NULL THEN 'malformed'
                    ELSE 'ok' END AS status,
               if(status = 'ok', r.fields, NULL) AS cells
        FROM split r JOIN split h USING (upload_id)
        WHERE h.record_no = 0 AND r.record_no > 0)
    SELECT upload_id, record_no::INT AS record_no, status,
           cells[list_position(header, 'Order ID')] AS order_id,
           cells[list_position(header, 'Order Date')] AS order_date,
           cells[list_position(header, 'Ship Mode')] AS ship_mode,
           cells[list_position(header, 'Customer ID')] AS customer_id,
           cells[list_position(header, 'Country')] AS country,
           cells[list_position(header, 'City')] AS city,
           cells[list_position(header, 'State')] AS state,
           cells[list_position(header, 'Region')] AS region,
           cells[list_position(header, 'Product ID')] AS product_id,
           cells[list_position(header, 'Category')] AS category,
           cells[list_position(header, 'Sub-Category')] AS sub_category,
           try_cast(regexp_extract(cells[list_position(header, 'Sales')], {_DECIMAL})
               AS DOUBLE) AS sales,
           try_cast(regexp_extract(cells[list_position(header, 'Quantity')], '^[+-]?\d+$')
               AS INT) AS quantity,
           try_cast(regexp_extract(cells[list_position(header, 'Discount')], {_DECIMAL})
               AS DOUBLE) AS discount,
           try_cast(regexp_extract(cells[list_position(header, 'Profit')], {_DECIMAL})
               AS DOUBLE) AS profit
    FROM bound)"""

MONTHLY_METRICS = f"""year, month, month_name, category, region,
    count(*) AS total_orders, sum(sales) AS total_sales, sum(quantity)::BIGINT AS total_quantity,
    sum(profit) AS total_profit, avg(profit) AS avg_profit, avg({MARGIN}) AS avg_profit_margin"""
MONTHLY_JOINS = """JOIN dimension_date USING (date_id)
    JOIN dimension_product USING (product_id)
    JOIN dimension_location USING (location_id)"""
