"""Reference SQL (DuckDB dialect) stating what the report jobs return.

These statements are an independent, single-node statement of each report's meaning over views
named ``sales_order``, ``sales_line`` and ``calendar``. The test suite runs them in DuckDB over the
same Parquet files and compares the results with the Spark jobs. They are not used by the jobs.
"""

# Shared CTEs: the normalized order day and the sales rows (line x header x calendar day).
SALES_ROWS_CTE = """
WITH dated_order AS (
    SELECT order_number, location_id, date_id AS raw_date_id,
           CASE WHEN regexp_full_match(trim(date_id, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN strftime(try_cast(trim(date_id, ' ') AS DATE), '%Y-%m-%d') END AS day
    FROM sales_order
),
sales AS (
    SELECT l.order_number, l.row_num, l.item_id, l.quantity, l.price, l.amount,
           o.location_id, c.date_id, c.year_month, c.the_year, c.month, c.weekday, c.week,
           c.quarter, c.period, c.half_month
    FROM sales_line l
    JOIN dated_order o ON o.order_number = l.order_number
    JOIN calendar c ON c.date_id = o.day
)
"""


def _grain(keys: str) -> str:
    return (
        SALES_ROWS_CTE
        + f"SELECT {keys}, count(DISTINCT order_number) AS order_count, "
        f"sum(amount) AS total_amount FROM sales GROUP BY {keys}"
    )


SALES_BY_YEAR = _grain("the_year")
SALES_BY_DAY = _grain("date_id")
SALES_BY_WEEKDAY = _grain("weekday")
SALES_BY_TEN_DAY_PERIOD = _grain("year_month, period")
SALES_BY_HALF_MONTH = _grain("year_month, half_month")
SALES_BY_MONTH = _grain("year_month")
SALES_BY_QUARTER = _grain("the_year, quarter")
SALES_BY_ISO_WEEK = (
    SALES_ROWS_CTE
    + """SELECT isoyear(CAST(date_id AS DATE))::INT AS iso_year, week,
       count(DISTINCT order_number) AS order_count, sum(amount) AS total_amount
FROM sales GROUP BY 1, 2"""
)

JOIN_SALES = SALES_ROWS_CTE + "SELECT * FROM sales"

JOIN_ORDER_LINES = """
SELECT o.order_number, o.location_id, o.date_id, l.row_num, l.item_id, l.quantity, l.price, l.amount
FROM sales_order o JOIN sales_line l ON l.order_number = o.order_number
"""

JOIN_ORDER_LINES_LEFT = """
SELECT o.order_number, o.location_id, o.date_id, l.row_num, l.item_id, l.quantity, l.price, l.amount
FROM sales_order o LEFT JOIN sales_line l ON l.order_number = o.order_number
"""

JOIN_ORDER_CALENDAR = (
    SALES_ROWS_CTE
    + """SELECT o.order_number, o.location_id, c.date_id, c.year_month, c.the_year, c.month, c.day,
       c.weekday, c.week, c.quarter, c.period, c.half_month
FROM dated_order o JOIN calendar c ON c.date_id = o.day"""
)

FILTER_SALES = (
    SALES_ROWS_CTE
    + """SELECT order_number, row_num, item_id, quantity, price, amount, location_id, date_id
FROM sales WHERE date_id >= '2023-01-01' AND date_id < '2024-01-01' AND amount >= 20.00"""
)

ORDERS_WITH_ITEMS = """
SELECT DISTINCT o.order_number FROM sales_order o
WHERE o.order_number IN (SELECT order_number FROM sales_line WHERE item_id IN ('BAG-0001'))
"""

SALES_ROLLUP = (
    SALES_ROWS_CTE
    + """SELECT the_year, quarter, month, grouping(the_year, quarter, month) AS level,
       sum(amount) AS total_amount
FROM sales GROUP BY ROLLUP (the_year, quarter, month)"""
)

SALES_CUBE = (
    SALES_ROWS_CTE
    + """SELECT the_year, location_id, grouping(the_year, location_id) AS level,
       count(DISTINCT order_number) AS order_count, sum(amount) AS total_amount
FROM sales GROUP BY CUBE (the_year, location_id)"""
)

ORDER_TOTALS = """
SELECT order_number, count(*) AS line_count, sum(quantity) AS units, sum(amount) AS total_amount
FROM sales_line GROUP BY order_number
"""

SALES_BY_LOCATION = (
    SALES_ROWS_CTE
    + """SELECT location_id, count(DISTINCT order_number) AS order_count,
       count(DISTINCT item_id) AS item_count, sum(amount) AS total_amount
FROM sales GROUP BY location_id"""
)

SALES_BY_ITEM = """
SELECT item_id, sum(quantity) AS units, sum(amount) AS total_amount, min(price) AS min_price,
       max(price) AS max_price,
       CASE WHEN sum(quantity) <> 0
            THEN CAST(sum(quantity * price) AS DOUBLE) / sum(quantity) END AS avg_price
FROM sales_line GROUP BY item_id
"""

MAX_ORDER_BY_YEAR = (
    SALES_ROWS_CTE
    + """SELECT the_year, max(t) AS max_order_amount FROM (
    SELECT the_year, order_number, sum(amount) AS t FROM sales GROUP BY 1, 2) GROUP BY 1"""
)

TOP_ORDERS = """
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, order_number) AS INT) AS rank,
       order_number, total_amount
FROM (SELECT order_number, sum(amount) AS total_amount FROM sales_line GROUP BY 1)
ORDER BY total_amount DESC, order_number LIMIT 10
"""

TOP_ITEM_BY_YEAR = (
    SALES_ROWS_CTE
    + """, per_item AS (
    SELECT the_year, item_id, sum(amount) AS total_amount FROM sales
    WHERE item_id IS NOT NULL GROUP BY 1, 2)
SELECT the_year, item_id, total_amount FROM per_item p
WHERE total_amount = (SELECT max(total_amount) FROM per_item q WHERE q.the_year = p.the_year)"""
)

TOP_ITEMS_BY_LOCATION = (
    SALES_ROWS_CTE
    + """SELECT * FROM (
    SELECT location_id, item_id, total_amount,
           CAST(rank() OVER (PARTITION BY location_id ORDER BY total_amount DESC) AS INT) AS rank
    FROM (SELECT location_id, item_id, sum(amount) AS total_amount FROM sales
          WHERE item_id IS NOT NULL GROUP BY 1, 2)) WHERE rank <= 5"""
)

LOCATION_RANK_BY_MONTH = (
    SALES_ROWS_CTE
    + """SELECT year_month, location_id, total_amount,
       CAST(rank() OVER (PARTITION BY year_month ORDER BY total_amount DESC) AS INT) AS rank
FROM (SELECT year_month, location_id, sum(amount) AS total_amount FROM sales
      WHERE location_id IS NOT NULL GROUP BY 1, 2)"""
)

YEAR_TO_DATE = (
    SALES_ROWS_CTE
    + """SELECT the_year, month, month_amount,
       sum(month_amount) OVER (PARTITION BY the_year ORDER BY month) AS ytd_amount
FROM (SELECT the_year, month, sum(amount) AS month_amount FROM sales GROUP BY 1, 2)"""
)


def _store_month_against(months_back: int) -> str:
    return (
        SALES_ROWS_CTE
        + f""", m AS (
    SELECT location_id, year_month, sum(amount) AS amount,
           (year_month // 100) * 12 + year_month % 100 - 1 AS mi
    FROM sales GROUP BY 1, 2)
SELECT a.location_id, a.year_month, a.amount, b.amount AS prev_amount, a.amount - b.amount AS change
FROM m a LEFT JOIN m b
  ON a.location_id IS NOT DISTINCT FROM b.location_id AND b.mi = a.mi - {months_back}"""
    )


MONTH_OVER_MONTH_BY_LOCATION = _store_month_against(1)
YEAR_OVER_YEAR_BY_LOCATION = _store_month_against(12)

TRAILING_7DAY_SALES_BY_LOCATION = (
    SALES_ROWS_CTE
    + """, d AS (
    SELECT location_id, date_id, sum(amount) AS day_amount FROM sales GROUP BY 1, 2)
SELECT a.location_id, a.date_id, a.day_amount, sum(b.day_amount) AS trailing_7day_amount
FROM d a JOIN d b ON a.location_id IS NOT DISTINCT FROM b.location_id
 AND CAST(b.date_id AS DATE) BETWEEN CAST(a.date_id AS DATE) - 6 AND CAST(a.date_id AS DATE)
GROUP BY 1, 2, 3"""
)

AVERAGE_ORDER_VALUE_BY_LOCATION_YEAR = (
    SALES_ROWS_CTE
    + """SELECT location_id, the_year, count(DISTINCT order_number) AS order_count,
       sum(amount) AS total_amount,
       CAST(sum(amount) AS DOUBLE) / count(DISTINCT order_number) AS avg_order_value
FROM sales GROUP BY 1, 2"""
)

ITEM_SHARE_OF_YEAR = (
    SALES_ROWS_CTE
    + """, p AS (SELECT the_year, item_id, sum(amount) AS total_amount FROM sales GROUP BY 1, 2)
SELECT the_year, item_id, total_amount,
       CASE WHEN sum(total_amount) OVER (PARTITION BY the_year) <> 0
            THEN CAST(total_amount AS DOUBLE)
                 / CAST(sum(total_amount) OVER (PARTITION BY the_year) AS DOUBLE) END AS share
FROM p"""
)

RETURNS_BY_ITEM = """
SELECT item_id,
       coalesce(sum(CASE WHEN quantity > 0 THEN quantity END), 0) AS sold_units,
       coalesce(-sum(CASE WHEN quantity < 0 THEN quantity END), 0) AS returned_units,
       coalesce(-sum(CASE WHEN quantity < 0 THEN amount END), 0) AS returned_amount,
       CASE WHEN coalesce(sum(CASE WHEN quantity > 0 THEN quantity END), 0) <> 0
            THEN coalesce(-sum(CASE WHEN quantity < 0 THEN quantity END), 0)::DOUBLE
                 / sum(CASE WHEN quantity > 0 THEN quantity END) END AS return_rate
FROM sales_line WHERE item_id IS NOT NULL GROUP BY item_id
"""

ITEM_PRICE_HISTORY = (
    SALES_ROWS_CTE
    + """SELECT item_id, price, min(date_id) AS first_day, max(date_id) AS last_day,
       count(*) AS line_count
FROM sales WHERE item_id IS NOT NULL AND price > 0 GROUP BY 1, 2"""
)

NEW_ITEMS_BY_MONTH = (
    SALES_ROWS_CTE
    + """, f AS (SELECT item_id, min(date_id) AS first_day FROM sales WHERE item_id IS NOT NULL GROUP BY 1)
SELECT c.year_month, count(DISTINCT f.item_id) AS new_items
FROM f JOIN (SELECT DISTINCT date_id, year_month FROM sales) c ON c.date_id = f.first_day
GROUP BY 1"""
)

LOCATION_YEAR_PIVOT = (
    SALES_ROWS_CTE
    + """SELECT location_id,
       sum(amount) FILTER (WHERE the_year = 2020) AS amount_2020,
       sum(amount) FILTER (WHERE the_year = 2021) AS amount_2021,
       sum(amount) FILTER (WHERE the_year = 2022) AS amount_2022,
       sum(amount) FILTER (WHERE the_year = 2023) AS amount_2023,
       sum(amount) FILTER (WHERE the_year = 2024) AS amount_2024
FROM sales WHERE the_year BETWEEN 2020 AND 2024 GROUP BY location_id"""
)

BASKET_SIZE_DISTRIBUTION = """
SELECT line_count, count(*) AS order_count
FROM (SELECT order_number, count(*) AS line_count FROM sales_line GROUP BY 1) GROUP BY 1
"""

ORDER_VALUE_BANDS = """
SELECT band, count(*) AS order_count, sum(t) AS total_amount FROM (
  SELECT sum(amount) AS t,
         CASE WHEN sum(amount) < 0 THEN 'negative' WHEN sum(amount) < 10 THEN '0-10'
              WHEN sum(amount) < 25 THEN '10-25' WHEN sum(amount) < 50 THEN '25-50'
              WHEN sum(amount) < 100 THEN '50-100' WHEN sum(amount) < 250 THEN '100-250'
              ELSE '250+' END AS band
  FROM sales_line GROUP BY order_number) GROUP BY band
"""


def _items_of_year(year: int) -> str:
    return f"SELECT DISTINCT item_id FROM sales WHERE item_id IS NOT NULL AND the_year = {year}"


ITEMS_IN_EITHER_YEAR = SALES_ROWS_CTE + f"{_items_of_year(2023)} UNION {_items_of_year(2024)}"
ITEMS_IN_BOTH_YEARS = SALES_ROWS_CTE + f"{_items_of_year(2023)} INTERSECT {_items_of_year(2024)}"
ITEMS_ONLY_IN_FIRST_YEAR = SALES_ROWS_CTE + f"{_items_of_year(2023)} EXCEPT {_items_of_year(2024)}"

ITEMS_IN_EVERY_LOCATION = (
    SALES_ROWS_CTE
    + """SELECT item_id FROM sales WHERE item_id IS NOT NULL AND location_id IS NOT NULL
GROUP BY item_id
HAVING count(DISTINCT location_id) =
       (SELECT count(DISTINCT location_id) FROM sales WHERE location_id IS NOT NULL)"""
)

NORMALIZE_DATE_ID = (
    SALES_ROWS_CTE
    + "SELECT order_number, location_id, raw_date_id AS date_id, day FROM dated_order"
)

RECONCILE_AMOUNT = """
SELECT order_number, row_num, item_id, quantity, price, amount, amount - quantity * price AS diff
FROM sales_line WHERE abs(amount - quantity * price) > 0.05
"""

FIND_UNMATCHED = (
    SALES_ROWS_CTE
    + """SELECT DISTINCT 'no_lines' AS problem, order_number FROM sales_order
WHERE order_number NOT IN (SELECT order_number FROM sales_line)
UNION
SELECT DISTINCT 'no_order', order_number FROM sales_line
WHERE order_number NOT IN (SELECT order_number FROM sales_order)
UNION
SELECT DISTINCT 'no_date', order_number FROM dated_order
WHERE day IS NULL OR day NOT IN (SELECT date_id FROM calendar)"""
)

DUPLICATE_ORDER_HEADERS = """
SELECT order_number, count(*) AS row_count,
       count(DISTINCT (coalesce(location_id, chr(0)) || chr(1) || coalesce(date_id, chr(0)))) AS distinct_rows
FROM sales_order GROUP BY order_number HAVING count(*) > 1
"""

DUPLICATE_LINE_KEYS = """
SELECT order_number, row_num, count(*) AS row_count,
       count(*) - count(DISTINCT (item_id, quantity, price, amount)) AS exact_copies
FROM sales_line GROUP BY order_number, row_num HAVING count(*) > 1
"""

DUPLICATE_CALENDAR_DAYS = """
SELECT date_id, count(*) AS row_count FROM calendar GROUP BY date_id HAVING count(*) > 1
"""

CALENDAR_GAPS = """
WITH d AS (SELECT try_strptime(date_id, '%Y-%m-%d')::DATE AS d FROM calendar
           WHERE regexp_full_match(date_id, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
SELECT strftime(g::DATE, '%Y-%m-%d') AS date_id
FROM generate_series((SELECT min(d) FROM d) + 1, (SELECT max(d) FROM d) - 1, INTERVAL 1 DAY) t(g)
WHERE g::DATE NOT IN (SELECT d FROM d WHERE d IS NOT NULL)
"""

# Report name -> reference SQL.
REFERENCE_SQL = {
    "sales_by_year": SALES_BY_YEAR,
    "sales_by_day": SALES_BY_DAY,
    "sales_by_weekday": SALES_BY_WEEKDAY,
    "sales_by_iso_week": SALES_BY_ISO_WEEK,
    "sales_by_ten_day_period": SALES_BY_TEN_DAY_PERIOD,
    "sales_by_half_month": SALES_BY_HALF_MONTH,
    "sales_by_month": SALES_BY_MONTH,
    "sales_by_quarter": SALES_BY_QUARTER,
    "join_sales": JOIN_SALES,
    "join_order_lines": JOIN_ORDER_LINES,
    "join_order_lines_left": JOIN_ORDER_LINES_LEFT,
    "join_order_calendar": JOIN_ORDER_CALENDAR,
    "filter_sales": FILTER_SALES,
    "orders_with_items": ORDERS_WITH_ITEMS,
    "sales_rollup": SALES_ROLLUP,
    "sales_cube": SALES_CUBE,
    "order_totals": ORDER_TOTALS,
    "sales_by_location": SALES_BY_LOCATION,
    "sales_by_item": SALES_BY_ITEM,
    "max_order_by_year": MAX_ORDER_BY_YEAR,
    "top_orders": TOP_ORDERS,
    "top_item_by_year": TOP_ITEM_BY_YEAR,
    "top_items_by_location": TOP_ITEMS_BY_LOCATION,
    "location_rank_by_month": LOCATION_RANK_BY_MONTH,
    "year_to_date": YEAR_TO_DATE,
    "month_over_month_by_location": MONTH_OVER_MONTH_BY_LOCATION,
    "year_over_year_by_location": YEAR_OVER_YEAR_BY_LOCATION,
    "trailing_7day_sales_by_location": TRAILING_7DAY_SALES_BY_LOCATION,
    "average_order_value_by_location_year": AVERAGE_ORDER_VALUE_BY_LOCATION_YEAR,
    "item_share_of_year": ITEM_SHARE_OF_YEAR,
    "returns_by_item": RETURNS_BY_ITEM,
    "item_price_history": ITEM_PRICE_HISTORY,
    "new_items_by_month": NEW_ITEMS_BY_MONTH,
    "location_year_pivot": LOCATION_YEAR_PIVOT,
    "basket_size_distribution": BASKET_SIZE_DISTRIBUTION,
    "order_value_bands": ORDER_VALUE_BANDS,
    "items_in_either_year": ITEMS_IN_EITHER_YEAR,
    "items_in_both_years": ITEMS_IN_BOTH_YEARS,
    "items_only_in_first_year": ITEMS_ONLY_IN_FIRST_YEAR,
    "items_in_every_location": ITEMS_IN_EVERY_LOCATION,
    "normalize_date_id": NORMALIZE_DATE_ID,
    "reconcile_amount": RECONCILE_AMOUNT,
    "find_unmatched": FIND_UNMATCHED,
    "duplicate_order_headers": DUPLICATE_ORDER_HEADERS,
    "duplicate_line_keys": DUPLICATE_LINE_KEYS,
    "duplicate_calendar_days": DUPLICATE_CALENDAR_DAYS,
    "calendar_gaps": CALENDAR_GAPS,
}


ITEM_PARETO_CLASSES = """
WITH p AS (SELECT item_id, sum(amount) AS total_amount FROM sales_line
           WHERE item_id IS NOT NULL GROUP BY item_id),
r AS (SELECT item_id, total_amount,
             row_number() OVER (ORDER BY total_amount DESC, item_id) AS rank,
             sum(total_amount) OVER (ORDER BY total_amount DESC, item_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
             sum(total_amount) OVER () AS grand
      FROM p)
SELECT item_id, total_amount, rank,
       CASE WHEN grand > 0 THEN CAST(running AS DOUBLE) / CAST(grand AS DOUBLE) END AS cum_share,
       CASE WHEN grand > 0 AND CAST(running AS DOUBLE) / CAST(grand AS DOUBLE) <= 0.8 THEN 'A'
            WHEN grand > 0 AND CAST(running AS DOUBLE) / CAST(grand AS DOUBLE) <= 0.95 THEN 'B'
            ELSE 'C' END AS abc
FROM r
"""

# Expected value of each calendar column for a date ``dd``.
_CALENDAR_RULES = {
    "year_month": "(year(dd) * 100 + month(dd))::INT",
    "the_year": "year(dd)::INT",
    "month": "month(dd)::INT",
    "day": "day(dd)::INT",
    "weekday": "isodow(dd)::INT",
    "week": "weekofyear(dd)::INT",
    "quarter": "quarter(dd)::INT",
    "period": "(CASE WHEN day(dd) <= 10 THEN 1 WHEN day(dd) <= 20 THEN 2 ELSE 3 END)::INT",
    "half_month": "(CASE WHEN day(dd) <= 15 THEN 1 ELSE 2 END)::INT",
}

VALIDATE_CALENDAR = (
    """
WITH d AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(date_id, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(date_id, '%Y-%m-%d')::DATE END AS dd
    FROM calendar)
SELECT DISTINCT * FROM (
"""
    + "\nUNION ALL\n".join(
        f"SELECT date_id, '{c}' AS column_name, {c} AS stored, {rule} AS expected FROM d "
        f"WHERE dd IS NOT NULL AND {c} IS DISTINCT FROM {rule}"
        for c, rule in _CALENDAR_RULES.items()
    )
    + """
UNION ALL
SELECT date_id, 'date_id', NULL::INT, NULL::INT FROM d WHERE dd IS NULL)
"""
)

CONFLICTING_ORDER_HEADERS = """
SELECT order_number, count(*) AS variants,
       list_sort(list_distinct(list(location_id))) AS locations,
       list_sort(list_distinct(list(date_id))) AS date_ids
FROM (SELECT DISTINCT order_number, location_id, date_id FROM sales_order)
GROUP BY order_number HAVING count(*) >= 2
"""

DATA_QUALITY_SUMMARY = (
    SALES_ROWS_CTE
    + """
SELECT 'header_copy' AS "check", (SELECT count(*) - count(DISTINCT order_number) FROM sales_order) AS row_count
UNION ALL SELECT 'bad_day', (SELECT count(*) FROM dated_order WHERE day IS NULL)
UNION ALL SELECT 'no_calendar_day', (SELECT count(*) FROM dated_order
                                     WHERE day IS NOT NULL AND day NOT IN (SELECT date_id FROM calendar))
UNION ALL SELECT 'no_lines', (SELECT count(DISTINCT order_number) FROM sales_order
                              WHERE order_number NOT IN (SELECT order_number FROM sales_line))
UNION ALL SELECT 'orphan_line', (SELECT count(*) FROM sales_line
                                 WHERE order_number NOT IN (SELECT order_number FROM sales_order))
UNION ALL SELECT 'line_key_repeat', (SELECT count(*) - count(DISTINCT (order_number, row_num)) FROM sales_line)
UNION ALL SELECT 'amount_mismatch', (SELECT count(*) FROM sales_line WHERE abs(amount - quantity * price) > 0.05)
UNION ALL SELECT 'zero_quantity', (SELECT count(*) FROM sales_line WHERE quantity = 0)
UNION ALL SELECT 'zero_price', (SELECT count(*) FROM sales_line WHERE price = 0)
UNION ALL SELECT 'null_item', (SELECT count(*) FROM sales_line WHERE item_id IS NULL)
UNION ALL SELECT 'return_line', (SELECT count(*) FROM sales_line WHERE quantity < 0)
"""
)

LATE_FEED_LINES = """
SELECT msg_id, order_number, row_num, sold_at, received_at,
       CAST(epoch_us(received_at) - epoch_us(sold_at) AS DOUBLE) / 1000000.0 AS delay_seconds
FROM line_feed WHERE epoch_us(received_at) - epoch_us(sold_at) > 600000000
"""

RECONCILE_FEED_WITH_BATCH = (
    SALES_ROWS_CTE
    + """, feed AS (SELECT msg_id, any_value(order_number) AS order_number, any_value(amount) AS amount
             FROM line_feed GROUP BY msg_id),
fo AS (SELECT order_number, count(*) AS feed_lines, sum(amount) AS feed_amount FROM feed GROUP BY 1),
bo AS (SELECT order_number, count(*) AS batch_lines, sum(amount) AS batch_amount FROM sales_line GROUP BY 1),
start AS (SELECT CAST(timezone('UTC', min(sold_at)) AS DATE) AS d FROM line_feed),
recent AS (SELECT DISTINCT o.order_number FROM dated_order o, start
           WHERE o.day IS NOT NULL AND CAST(o.day AS DATE) >= start.d),
scope AS (SELECT order_number FROM fo
          UNION SELECT order_number FROM bo WHERE order_number IN (SELECT order_number FROM recent))
SELECT s.order_number, coalesce(feed_lines, 0) AS feed_lines, coalesce(batch_lines, 0) AS batch_lines,
       feed_amount, batch_amount,
       CASE WHEN coalesce(batch_lines, 0) = 0 THEN 'feed_only'
            WHEN coalesce(feed_lines, 0) = 0 THEN 'batch_only'
            WHEN feed_lines <> batch_lines OR feed_amount IS DISTINCT FROM batch_amount THEN 'differs'
            ELSE 'same' END AS status
FROM scope s LEFT JOIN fo ON fo.order_number = s.order_number
LEFT JOIN bo ON bo.order_number = s.order_number"""
)

PARAMETERIZED_SQL_REPORT = (
    SALES_ROWS_CTE
    + """SELECT location_id, month, count(DISTINCT order_number) AS order_count,
       sum(amount) AS total_amount
FROM sales WHERE the_year = 2023 GROUP BY location_id, month"""
)

PUSHDOWN_LINE_SCAN = """
SELECT order_number, item_id, amount FROM sales_line WHERE amount >= 100.00 AND item_id IS NOT NULL
"""

PUBLISHED_SALES_FACT = (
    SALES_ROWS_CTE
    + """SELECT order_number, row_num, item_id, quantity, price, amount, location_id, date_id,
       year_month, the_year, quarter, month, week, weekday FROM sales"""
)

LOAD_CALENDAR_TABLE = """
SELECT date_id, year_month, the_year, month, day, weekday, week, quarter, period, half_month
FROM calendar
"""

RETURNS_BY_LOCATION = (
    SALES_ROWS_CTE
    + """SELECT location_id,
       coalesce(sum(CASE WHEN quantity > 0 THEN quantity END), 0) AS sold_units,
       coalesce(-sum(CASE WHEN quantity < 0 THEN quantity END), 0) AS returned_units,
       coalesce(-sum(CASE WHEN quantity < 0 THEN amount END), 0) AS returned_amount,
       CASE WHEN coalesce(sum(CASE WHEN quantity > 0 THEN quantity END), 0) <> 0
            THEN coalesce(-sum(CASE WHEN quantity < 0 THEN quantity END), 0)::DOUBLE
                 / sum(CASE WHEN quantity > 0 THEN quantity END) END AS return_rate
FROM sales GROUP BY location_id"""
)

ITEM_PRICE_CHANGES = (
    SALES_ROWS_CTE
    + """, priced AS (
    SELECT item_id, date_id, price, row_number() OVER (
               PARTITION BY item_id, date_id ORDER BY count(*) DESC, price) AS place
    FROM sales WHERE item_id IS NOT NULL AND price > 0 GROUP BY item_id, date_id, price)
SELECT item_id, change_day, old_price, new_price FROM (
    SELECT item_id, date_id AS change_day, price AS new_price,
           lag(price) OVER (PARTITION BY item_id ORDER BY date_id) AS old_price
    FROM priced WHERE place = 1) WHERE old_price <> new_price"""
)

REFERENCE_SQL.update(
    {
        "returns_by_location": RETURNS_BY_LOCATION,
        "item_price_changes": ITEM_PRICE_CHANGES,
        "item_pareto_classes": ITEM_PARETO_CLASSES,
        "validate_calendar": VALIDATE_CALENDAR,
        "conflicting_order_headers": CONFLICTING_ORDER_HEADERS,
        "data_quality_summary": DATA_QUALITY_SUMMARY,
        "late_feed_lines": LATE_FEED_LINES,
        "reconcile_feed_with_batch": RECONCILE_FEED_WITH_BATCH,
        "parameterized_sql_report": PARAMETERIZED_SQL_REPORT,
        "pushdown_line_scan": PUSHDOWN_LINE_SCAN,
        "publish_sales_fact": PUBLISHED_SALES_FACT,
        "export_sales_object_store": PUBLISHED_SALES_FACT,
        "load_calendar_table": LOAD_CALENDAR_TABLE,
        "yearly_sales_report": SALES_BY_YEAR,
    }
)
