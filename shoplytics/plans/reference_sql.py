"""Reference SQL (DuckDB dialect) stating what the queries return.

Each constant is a complete DuckDB query over the raw tables registered as
views ``order_lines``, ``feed_files`` and ``label_rules``. They are written
independently of the Spark plans and used by the tests as oracles: the
Spark result of a query must equal its reference SQL result.

Money ratios are rounded half away from zero in integer cents, since
DuckDB divides decimals in floating point.
"""

from __future__ import annotations


def _ratio(num_cents: str, den: str, places: int, den_cents: bool = False) -> str:
    """SQL for ``num / den`` rounded half away from zero to ``places``.

    ``num_cents`` is an integer amount of cents; ``den`` an integer count,
    or an integer amount of cents when ``den_cents``.
    """
    a = f"(CAST({num_cents} AS HUGEINT) * {10 ** (places + (2 if den_cents else 0))})"
    b = f"(CAST({den} AS HUGEINT) * 100)"
    q = f"((2 * abs({a}) + abs({b})) // (2 * abs({b})))"
    signed = f"(CASE WHEN ({a} < 0) <> ({b} < 0) THEN -{q} ELSE {q} END)"
    unit = "0." + "0" * (places - 1) + "1" if places else "1"
    return f"(CASE WHEN {b} <> 0 THEN CAST({signed} AS DECIMAL(18,0)) * {unit} END)"


_MONTHS = ", ".join(
    f"'{m}'" for m in (
        "january", "february", "march", "april", "may", "june",
        "july", "august", "september", "october", "november", "december",
    )
)

_MONTH_NO = (
    "CASE month WHEN 'January' THEN 1 WHEN 'February' THEN 2 WHEN 'March' THEN 3 "
    "WHEN 'April' THEN 4 WHEN 'May' THEN 5 WHEN 'June' THEN 6 WHEN 'July' THEN 7 "
    "WHEN 'August' THEN 8 WHEN 'September' THEN 9 WHEN 'October' THEN 10 "
    "WHEN 'November' THEN 11 WHEN 'December' THEN 12 ELSE 13 END"
)

_TIME_RE = r"^\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})\s*$"

# The cleaning chain: files, classified raw lines, staged lines, the chosen
# line per order, and the sales rows.
_BASE = rf"""
WITH files AS (
  SELECT file_id, feed_id, path, delivered_at,
         lower(regexp_extract(path, '(?i)(?:^|/)sales_([a-z]+)\.csv$', 1)) AS word,
         row_number() OVER (PARTITION BY path ORDER BY delivered_at DESC, file_id DESC) > 1 AS superseded
  FROM feed_files
), files_m AS (
  SELECT *, CASE WHEN word IN ({_MONTHS}) THEN upper(word[1]) || word[2:] END AS month FROM files
), classified AS (
  SELECT l.*, f.month,
    CASE
      WHEN coalesce(f.superseded, true) THEN 'superseded'
      WHEN l.order_id = 'Order ID' THEN 'header'
      WHEN l.quantity_ordered IS NULL OR l.quantity_ordered = ''
        OR l.price_each IS NULL OR l.price_each = '' THEN 'blank'
      WHEN l.order_id IS NULL OR l.product IS NULL OR l.order_date IS NULL
        OR l.purchase_address IS NULL THEN 'missing'
      WHEN NOT regexp_full_match(l.quantity_ordered, '[0-9]+')
        OR coalesce(try_cast(l.quantity_ordered AS INTEGER) <= 0, true) THEN 'bad_quantity'
      WHEN NOT regexp_full_match(l.price_each, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
        OR coalesce(try_cast(l.price_each AS DECIMAL(10,2)) <= 0, true) THEN 'bad_price'
    END AS reason
  FROM order_lines l LEFT JOIN files_m f USING (file_id)
), lines_cur AS (
  SELECT l.*, f.month FROM order_lines l JOIN files_m f USING (file_id) WHERE NOT f.superseded
), staged AS (
  SELECT file_id, line_no,
         substring(order_id, 1, 50) AS order_id,
         substring(product, 1, 200) AS product,
         CAST(quantity_ordered AS INTEGER) AS quantity_ordered,
         CAST(price_each AS DECIMAL(10,2)) AS price_each,
         order_date, purchase_address, month
  FROM classified WHERE reason IS NULL
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_date, product, quantity_ordered, price_each, purchase_address,
             month NULLS FIRST, file_id, line_no) AS rn
  FROM staged
), chosen AS (
  SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
), parts AS (
  SELECT *, regexp_extract(order_date, '{_TIME_RE}', ['mo', 'd', 'y', 'h', 'mi']) AS p,
         regexp_matches(order_date, '{_TIME_RE}') AS shaped
  FROM chosen
), timed AS (
  SELECT *,
    CASE WHEN shaped THEN
      CASE WHEN TRY_CAST(p.y AS INTEGER) < 70 THEN 2000 ELSE 1900 END + TRY_CAST(p.y AS INTEGER) END AS yr,
    CASE WHEN shaped THEN TRY_CAST(p.mo AS INTEGER) END AS mo_i,
    CASE WHEN shaped THEN TRY_CAST(p.d AS INTEGER) END AS d_i,
    CASE WHEN shaped THEN TRY_CAST(p.h AS INTEGER) END AS h_i,
    CASE WHEN shaped THEN TRY_CAST(p.mi AS INTEGER) END AS mi_i
  FROM parts
), judged AS (
  SELECT *,
    shaped AND mo_i BETWEEN 1 AND 12 AND h_i BETWEEN 0 AND 23 AND mi_i BETWEEN 0 AND 59
      AND d_i >= 1 AND d_i <= day(last_day(make_date(yr, CASE WHEN mo_i BETWEEN 1 AND 12 THEN mo_i ELSE 1 END, 1)))
      AS time_ok
  FROM timed
), sales AS (
  SELECT order_id, product, quantity_ordered, price_each,
         CAST(make_timestamp(yr, mo_i, d_i, h_i, mi_i, 0.0) AS TIMESTAMP) AS order_date,
         purchase_address, month
  FROM judged WHERE time_ok
), s AS (
  SELECT *, quantity_ordered * CAST(price_each * 100 AS BIGINT) AS cents,
         CAST(price_each * 100 AS BIGINT) AS price_cents
  FROM sales
), geo AS (
  SELECT *,
    CASE WHEN length(purchase_address) >= 8 THEN substring(purchase_address, length(purchase_address) - 7, 2)
         WHEN length(purchase_address) = 7 THEN substring(purchase_address, 1, 1)
         ELSE '' END AS state,
    trim(split_part(purchase_address, ',', 2)) AS city,
    split_part(purchase_address, ', ', 2) AS city_raw,
    right(purchase_address, 5) AS zip_code
  FROM s
)
"""

_CITY_NORM = (
    "array_to_string(list_transform(regexp_extract_all(city, '[\\pL\\pN]+|[^\\pL\\pN]+'), "
    "lambda x: CASE WHEN regexp_matches(x, '^[\\pL\\pN]') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '')"
)


def _label(kind: str, alias: str) -> str:
    """A CTE giving each sold product its first matching ``kind`` label."""
    return f"""
, {alias} AS (
  SELECT p.product, arg_min(r.label, r.priority) AS label
  FROM (SELECT DISTINCT product FROM s) p
  JOIN label_rules r ON r.kind = '{kind}' AND contains(p.product, r.pattern)
  GROUP BY p.product
)"""


_TEXT_FIELDS = (
    "order_id", "product", "quantity_ordered", "price_each", "order_date", "purchase_address",
)

AUDIT_SOURCE_COLUMNS = _BASE + """
, t AS (SELECT 'sales_' || coalesce(lower(month), 'unknown') AS table_name, * FROM lines_cur)
""" + "\nUNION ALL\n".join(
    f"SELECT table_name, '{c}' AS column_name, 'string' AS data_type, {i} AS ordinal, "
    f"count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {c} = '') AS empties FROM t GROUP BY table_name"
    for i, c in enumerate(_TEXT_FIELDS, start=1)
)

COUNT_HEADER_ROWS = _BASE + """
SELECT month, count(*) FILTER (WHERE order_id = 'Order ID') AS header_rows
FROM lines_cur GROUP BY month
"""

MONTH_COVERAGE = _BASE + """
SELECT month, count(*) AS lines, min(order_date) AS first_date
FROM staged GROUP BY month ORDER BY first_date, month
"""

FIND_EMPTY_FIELDS = _BASE + """
SELECT * FROM staged
WHERE order_id = '' OR product = '' OR order_date = '' OR purchase_address = '' OR month = ''
"""

FIND_MALFORMED_DATES = _BASE + """
SELECT order_id, order_date, file_id, line_no FROM chosen
WHERE order_date IS NULL OR NOT regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}')
"""

FIND_DUPLICATE_ORDERS = _BASE + """
SELECT * FROM staged
WHERE order_id IN (SELECT order_id FROM staged GROUP BY order_id HAVING count(*) > 1)
"""

MONTH_DATE_MISMATCH = _BASE + """
SELECT month, monthname(order_date) AS date_month, count(*) AS lines
FROM s WHERE month IS DISTINCT FROM monthname(order_date)
GROUP BY ALL
"""

FILE_LOAD_SUMMARY = _BASE + """
SELECT f.file_id, f.feed_id, f.month, f.superseded,
  (SELECT count(*) FROM order_lines l WHERE l.file_id = f.file_id) AS lines,
  (SELECT count(*) FROM staged st WHERE st.file_id = f.file_id) AS staged_lines
FROM files_m f
"""

GRAND_TOTALS = _BASE + """
SELECT sum(quantity_ordered) AS units, sum(quantity_ordered * price_each) AS revenue,
       count(DISTINCT order_id) AS orders
FROM s
"""

PRODUCT_CATALOG = _BASE + """
SELECT DISTINCT product, price_each FROM s
"""

CATEGORY_REVENUE = _BASE + _label("category", "lab") + """
SELECT lab.label AS category, count(*) AS lines, sum(quantity_ordered * price_each) AS revenue
FROM s LEFT JOIN lab USING (product)
GROUP BY lab.label ORDER BY revenue DESC, category
"""

BRAND_REVENUE_SHARE = _BASE + _label("brand", "lab") + f"""
, b AS (
  SELECT lab.label AS brand, sum(quantity_ordered * price_each) AS revenue, sum(cents) AS c
  FROM s LEFT JOIN lab USING (product) GROUP BY lab.label
)
SELECT brand, revenue, {_ratio("c * 100", "(SELECT sum(c) FROM b)", 1, den_cents=True)} AS percent
FROM b ORDER BY percent DESC, brand
"""

STATE_REVENUE = _BASE + """
SELECT state, count(*) AS lines, sum(quantity_ordered * price_each) AS revenue
FROM geo GROUP BY state ORDER BY revenue DESC, state
"""

STATE_ORDERS = _BASE + """
SELECT state, count(DISTINCT order_id) AS orders, sum(quantity_ordered * price_each) AS revenue
FROM geo GROUP BY state
"""

STATE_ORDER_VALUE = _BASE + f"""
, g AS (
  SELECT state, count(DISTINCT order_id) AS orders, sum(quantity_ordered * price_each) AS revenue,
         sum(cents) AS c
  FROM geo GROUP BY state
)
SELECT state, orders, revenue, {_ratio("c", "orders", 2)} AS aov FROM g
ORDER BY aov DESC, state
"""

STATE_MONTH_REVENUE = _BASE + f"""
, sm AS (
  SELECT state, month, count(DISTINCT order_id) AS orders,
         sum(quantity_ordered * price_each) AS revenue, sum(cents) AS c, {_MONTH_NO} AS mno
  FROM geo GROUP BY state, month
), st AS (
  SELECT *, sum(c) OVER (PARTITION BY state) AS state_c FROM sm
)
SELECT state, month, orders, revenue,
       {_ratio("c * 100", "state_c", 1, den_cents=True)} AS percent,
       CAST(row_number() OVER (PARTITION BY state ORDER BY revenue DESC, mno) AS INTEGER) AS rank
FROM st ORDER BY state, mno
"""

REPEAT_ADDRESSES = _BASE + """
, a AS (
  SELECT purchase_address, count(DISTINCT date_trunc('month', order_date)) AS months,
         count(*) AS orders, sum(quantity_ordered * price_each) AS revenue,
         min(order_date) AS first_order, max(order_date) AS last_order
  FROM s GROUP BY purchase_address
)
SELECT purchase_address, orders, months, revenue, first_order, last_order FROM a
WHERE months > 1
ORDER BY months DESC, orders DESC, revenue DESC, purchase_address
"""

CITY_REVENUE = _BASE + """
SELECT city_raw AS city, sum(quantity_ordered * price_each) AS revenue FROM geo GROUP BY city_raw
"""

CITY_REVENUE_NORMALIZED = _BASE + f"""
SELECT {_CITY_NORM} AS city_normalized, count(DISTINCT order_id) AS orders,
       sum(quantity_ordered * price_each) AS revenue
FROM geo GROUP BY 1
"""

TOP_CITIES = _BASE + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY sum(quantity_ordered * price_each) DESC, city) AS INTEGER) AS rank,
         city, sum(quantity_ordered * price_each) AS revenue
  FROM geo GROUP BY city
) WHERE rank <= 5 ORDER BY rank
"""

TOP_ZIP_CODES = _BASE + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY sum(quantity_ordered * price_each) DESC, zip_code, city) AS INTEGER) AS rank,
         zip_code, city, count(*) AS lines, sum(quantity_ordered * price_each) AS revenue
  FROM geo GROUP BY zip_code, city
) WHERE rank <= 15 ORDER BY rank
"""

ZIP_REVENUE_SHARE = _BASE + f"""
, z AS (
  SELECT zip_code, city, sum(quantity_ordered * price_each) AS revenue, sum(cents) AS c
  FROM geo GROUP BY zip_code, city
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC, zip_code, city) AS INTEGER) AS rank,
         zip_code, city, revenue,
         {_ratio("c * 100", "(SELECT sum(c) FROM z)", 1, den_cents=True)} AS percent
  FROM z
) WHERE rank <= 10 ORDER BY rank
"""

CITY_REVENUE_SHARE = _BASE + f"""
, c1 AS (
  SELECT city, sum(quantity_ordered * price_each) AS revenue, sum(cents) AS c FROM geo GROUP BY city
)
SELECT city, revenue, {_ratio("c * 100", "(SELECT sum(c) FROM c1)", 1, den_cents=True)} AS percent FROM c1
"""

CITY_PRODUCT_COUNTS = _BASE + """
SELECT city, product, count(*) AS lines FROM geo GROUP BY city, product
ORDER BY city, lines DESC, product
"""

TOP_PRODUCTS_PER_CITY = _BASE + """
SELECT city, rank, product, lines FROM (
  SELECT city, product, count(*) AS lines,
         CAST(row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, product) AS INTEGER) AS rank
  FROM geo GROUP BY city, product
) WHERE rank <= 5 ORDER BY city, rank
"""

BUILD_SALES_TABLE = _BASE + """
SELECT * FROM sales
"""

BUILD_STAGED_LINES = _BASE + """
SELECT * FROM staged
"""

# Loading deliveries wave by wave ends in the same sales table.
RELOAD_REDELIVERED_MONTHS = BUILD_SALES_TABLE

QUARANTINE_REJECTED_LINES = _BASE + """
SELECT file_id, line_no, reason FROM classified WHERE reason IS NOT NULL
UNION ALL
SELECT st.file_id, st.line_no,
       CASE WHEN j.file_id IS NULL THEN 'duplicate' ELSE 'bad_date' END AS reason
FROM staged st LEFT JOIN judged j USING (file_id, line_no)
WHERE j.file_id IS NULL OR NOT j.time_ok
"""

CLEANING_REPORT = _BASE + f"""
, o AS (
  SELECT reason AS outcome FROM classified WHERE reason IS NOT NULL
  UNION ALL
  SELECT CASE WHEN j.file_id IS NULL THEN 'duplicate' WHEN j.time_ok THEN 'kept' ELSE 'bad_date' END
  FROM staged st LEFT JOIN judged j USING (file_id, line_no)
), g AS (SELECT outcome, count(*) AS rows FROM o GROUP BY outcome)
SELECT outcome, rows,
       CAST({_ratio("rows * 10000", "(SELECT count(*) FROM order_lines)", 2)} AS DECIMAL(5,2)) AS percent
FROM g
"""

ENRICH_SALES = _BASE + _label("category", "cat") + _label("brand", "br") + f"""
SELECT order_id, product, quantity_ordered, price_each, order_date, purchase_address, month,
       state, city, zip_code, {_CITY_NORM} AS city_normalized,
       cat.label AS category, br.label AS brand,
       CAST(hour(order_date) AS INTEGER) AS order_hour,
       CAST(dayofweek(order_date) AS INTEGER) AS day_of_week,
       monthname(order_date) AS month_name
FROM geo LEFT JOIN cat USING (product) LEFT JOIN br USING (product)
"""

DEDUPE_EXACT_COPIES = _BASE + """
SELECT * FROM staged
QUALIFY row_number() OVER (
  PARTITION BY order_id, product, quantity_ordered, price_each, order_date, purchase_address, month
  ORDER BY file_id, line_no) = 1
"""

_MONTHLY = f"""
, m AS (
  SELECT month, count(DISTINCT order_id) AS orders, sum(quantity_ordered) AS units,
         sum(quantity_ordered * price_each) AS revenue, sum(cents) AS c,
         count(order_id) AS lines, min(order_date) AS first_sale, {_MONTH_NO} AS mno
  FROM s GROUP BY month
)
"""

MONTHLY_SUMMARY = _BASE + _MONTHLY + f"""
SELECT month, orders, units, revenue, {_ratio("c", "orders", 2)} AS aov FROM m ORDER BY mno
"""

EXPORT_MONTHLY_SUMMARY = _BASE + _MONTHLY + f"""
SELECT month, orders AS unique_orders, units AS total_products_sold, revenue AS total_revenue,
       {_ratio("c", "orders", 2)} AS avg_order_value
FROM m ORDER BY mno
"""

MONTHLY_SUMMARY_ALL_LINES = _BASE + f"""
, x AS (
  SELECT DISTINCT order_id, product, quantity_ordered, price_each, order_date, purchase_address, month
  FROM staged
), m AS (
  SELECT month, count(DISTINCT order_id) AS orders, sum(quantity_ordered) AS units,
         sum(quantity_ordered * price_each) AS revenue,
         sum(quantity_ordered * CAST(price_each * 100 AS BIGINT)) AS c, {_MONTH_NO} AS mno
  FROM x GROUP BY month
)
SELECT month, orders, units, revenue, {_ratio("c", "orders", 2)} AS aov FROM m ORDER BY mno
"""

ORDER_SIZE_DISTRIBUTION = _BASE + f"""
, x AS (
  SELECT DISTINCT order_id, product, quantity_ordered, price_each, order_date, purchase_address, month
  FROM staged
), o AS (
  SELECT order_id, count(*) AS lines, sum(quantity_ordered) AS units,
         sum(quantity_ordered * price_each) AS revenue,
         sum(quantity_ordered * CAST(price_each * 100 AS BIGINT)) AS c
  FROM x GROUP BY order_id
), z AS (
  SELECT CAST(lines AS INTEGER) AS lines_per_order, count(*) AS orders, sum(lines) AS lines,
         sum(units) AS units, sum(revenue) AS revenue, sum(c) AS c
  FROM o GROUP BY lines
)
SELECT lines_per_order, orders, lines, units, revenue,
       {_ratio("c * 100", "(SELECT sum(c) FROM z)", 1, den_cents=True)} AS percent
FROM z ORDER BY lines_per_order
"""

MONTHLY_SUMMARY_FIRST_SALE = _BASE + _MONTHLY + f"""
SELECT month, orders, units, revenue, {_ratio("c", "orders", 2)} AS aov, first_sale
FROM m ORDER BY first_sale, month
"""

MONTHLY_LINE_SUMMARY = _BASE + _MONTHLY + f"""
SELECT month, lines, units, revenue, {_ratio("c", "lines", 2)} AS avg_line_value FROM m ORDER BY mno
"""

MONTHLY_REVENUE = _BASE + _MONTHLY + """
SELECT month, orders, revenue FROM m
"""

MONTHS_BY_REVENUE = _BASE + _MONTHLY + f"""
SELECT month, lines, revenue, {_ratio("c", "lines", 2)} AS avg_line_value,
       CAST(row_number() OVER (ORDER BY revenue DESC, month NULLS FIRST) AS INTEGER) AS rank
FROM m ORDER BY rank
"""

SEASONAL_INDEX = _BASE + _MONTHLY + """
SELECT month, revenue, CAST(c AS DOUBLE) / (SELECT avg(CAST(c AS DOUBLE)) FROM m WHERE month IS NOT NULL)
       AS seasonal_index
FROM m WHERE month IS NOT NULL ORDER BY mno
"""

MONTHLY_GROWTH = _BASE + _MONTHLY + f"""
, g AS (SELECT month, revenue, c, lag(c) OVER (ORDER BY mno) AS pc, mno FROM m WHERE month IS NOT NULL)
SELECT month, revenue, {_ratio("(c - pc) * 100", "pc", 2, den_cents=True)} AS change_percent
FROM g ORDER BY mno
"""

REVENUE_EXTREMES = _BASE + _MONTHLY + f"""
, k AS (SELECT * FROM m WHERE month IS NOT NULL)
, hi AS (SELECT month, revenue, c FROM k ORDER BY revenue DESC, mno LIMIT 1)
, lo AS (SELECT month, revenue, c FROM k ORDER BY revenue, mno LIMIT 1)
SELECT hi.month AS peak_month, hi.revenue AS peak_revenue, lo.month AS low_month,
       lo.revenue AS low_revenue, {_ratio("hi.c", "lo.c", 2, den_cents=True)} AS ratio
FROM hi, lo
"""

PREMIUM_MIX = _BASE + f"""
, p AS (
  SELECT month, coalesce(sum(quantity_ordered) FILTER (WHERE price_each >= 500), 0) AS premium_units,
         coalesce(sum(quantity_ordered * price_each) FILTER (WHERE price_each >= 500), 0) AS premium_revenue,
         coalesce(sum(cents) FILTER (WHERE price_each >= 500), 0) AS pc, sum(cents) AS c
  FROM s GROUP BY month
)
SELECT month, premium_units, premium_revenue, {_ratio("pc * 100", "c", 2, den_cents=True)} AS percent FROM p
"""

ORDER_VALUE_TREND = _BASE + _MONTHLY + f"""
, a AS (SELECT month, mno, {_ratio("c", "orders", 2)} AS aov FROM m WHERE month IS NOT NULL)
SELECT month, aov, aov - lag(aov) OVER (ORDER BY mno) AS aov_change FROM a ORDER BY mno
"""

_PER_PRODUCT = """
, pp AS (
  SELECT product, sum(quantity_ordered * price_each) AS revenue, sum(quantity_ordered) AS units,
         count(*) AS lines, sum(price_cents) AS psum, sum(cents) AS c
  FROM s GROUP BY product
)
"""

PRODUCT_REVENUE = _BASE + _PER_PRODUCT + """
SELECT product, revenue, units FROM pp ORDER BY revenue DESC, product
"""

TOP10_PRODUCT_REVENUE = _BASE + _PER_PRODUCT + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product) AS INTEGER) AS rank, product, revenue, units
FROM pp ORDER BY revenue DESC, product LIMIT 10
"""

PRODUCT_PRICE_RANKING = _BASE + _PER_PRODUCT + f"""
SELECT product, {_ratio("psum", "lines", 2)} AS avg_price, lines FROM pp ORDER BY avg_price DESC, product
"""

PRICE_DRIFT = _BASE + f"""
, d AS (
  SELECT product,
    sum(price_cents) FILTER (WHERE month = 'January') AS js, count(*) FILTER (WHERE month = 'January') AS jn,
    sum(price_cents) AS ts, count(*) AS tn,
    sum(price_cents) FILTER (WHERE month = 'December') AS ds, count(*) FILTER (WHERE month = 'December') AS dn
  FROM s GROUP BY product
)
SELECT product, {_ratio("js", "jn", 6)} AS first_price, {_ratio("ts", "tn", 6)} AS avg_price,
       {_ratio("ds", "dn", 6)} AS last_price
FROM d ORDER BY avg_price DESC, product
"""

_MONTH_COLS = ",\n".join(
    f"  coalesce(sum(quantity_ordered) FILTER (WHERE month = '{m}'), 0) AS {m.lower()}"
    for m in (
        "January", "February", "March", "April", "May", "June",
        "July", "August", "September", "October", "November", "December",
    )
)

PRODUCT_MONTH_UNITS = _BASE + f"""
SELECT product, {_ratio("sum(price_cents)", "count(*)", 2)} AS avg_price,
{_MONTH_COLS}
FROM s GROUP BY product ORDER BY avg_price DESC, product
"""

WATCHLIST_MONTH_UNITS = _BASE + f"""
SELECT product,
{_MONTH_COLS}
FROM s
WHERE product IN ('Korvel Book Pro Laptop', 'Quillon Slate Laptop', 'Korvel kPhone',
                  'Astrelo 27in 4K Gaming Monitor', '34in Ultrawide Monitor')
GROUP BY product
"""

PRODUCT_ANALYSIS = _BASE + _PER_PRODUCT + _label("brand", "br") + f"""
SELECT product, br.label AS product_category, {_ratio("psum", "lines", 6)} AS avg_price,
       lines AS times_ordered, units AS total_quantity_sold, revenue AS total_revenue
FROM pp LEFT JOIN br USING (product) ORDER BY total_revenue DESC, product
"""

EXPORT_PRODUCT_ANALYSIS = PRODUCT_ANALYSIS


def _top_priced(month: str | None, n: int, with_detail: bool) -> str:
    where = f"WHERE month = '{month}'" if month else ""
    cols = "rank, product, lines, avg_price, revenue" if with_detail else "rank, product, avg_price"
    return _BASE + f"""
, t AS (
  SELECT product, count(*) AS lines, sum(price_cents) AS psum,
         sum(quantity_ordered * price_each) AS revenue
  FROM s {where} GROUP BY product
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY CAST(psum AS DOUBLE) / lines DESC, product) AS INTEGER) AS rank,
         product, lines, {_ratio("psum", "lines", 6)} AS avg_price, revenue
  FROM t
)
SELECT {cols} FROM r WHERE rank <= {n} ORDER BY rank
"""


TOP_PRICED_IN_SEPTEMBER = _top_priced("September", 10, True)
TOP_PRICED_IN_FEBRUARY = _top_priced("February", 10, True)
TOP_PRICED_PRODUCTS = _top_priced(None, 5, False)

ABC_ANALYSIS = _BASE + _PER_PRODUCT + f"""
, w AS (
  SELECT product, revenue, c,
         sum(c) OVER (ORDER BY revenue DESC, product ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(c) OVER () AS total
  FROM pp
)
SELECT product, revenue, {_ratio("cum * 100", "total", 2, den_cents=True)} AS cumulative_percent,
       CASE WHEN (cum - c) * 100 < total * 80 THEN 'A'
            WHEN (cum - c) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM w ORDER BY revenue DESC, product
"""

ORDERS_BY_HOUR = _BASE + """
SELECT CAST(hour(order_date) AS INTEGER) AS hour, count(*) AS lines FROM s GROUP BY 1 ORDER BY 1
"""

ORDERS_BY_DOW = _BASE + """
SELECT CAST(dayofweek(order_date) AS INTEGER) AS dow, count(*) AS lines FROM s GROUP BY 1 ORDER BY 1
"""

WEEKDAY_SUMMARY = _BASE + f"""
, w AS (
  SELECT CAST(isodow(order_date) AS INTEGER) AS iso_day, dayname(order_date) AS weekday,
         count(*) AS lines, sum(quantity_ordered * price_each) AS revenue, sum(cents) AS c
  FROM s GROUP BY 1, 2
)
SELECT iso_day, weekday, lines, revenue, {_ratio("c", "lines", 2)} AS avg_line_value FROM w ORDER BY iso_day
"""

DAILY_REVENUE = _BASE + """
SELECT CAST(order_date AS DATE) AS day, count(*) AS lines, sum(quantity_ordered * price_each) AS revenue
FROM s GROUP BY 1 ORDER BY 1
"""

REVENUE_MOVING_AVERAGE = _BASE + f"""
, d AS (
  SELECT CAST(order_date AS DATE) AS day, sum(quantity_ordered * price_each) AS revenue, sum(cents) AS c
  FROM s GROUP BY 1
), w AS (
  SELECT day, revenue,
         sum(c) OVER (ORDER BY day ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS wc,
         count(*) OVER (ORDER BY day ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS wn
  FROM d
)
SELECT day, revenue, {_ratio("wc", "wn", 6)} AS moving_avg FROM w ORDER BY day
"""

HOUR_WEEKDAY_ACTIVITY = _BASE + """
SELECT CAST(dayofweek(order_date) AS INTEGER) AS dow, CAST(hour(order_date) AS INTEGER) AS hour,
       count(*) AS lines, sum(quantity_ordered * price_each) AS revenue
FROM s GROUP BY 1, 2 ORDER BY 1, 2
"""


_COPIES_REMOVED = _BASE + """
, lines AS (
  SELECT min(file_id * 1000000000 + line_no) AS place, order_id, product, quantity_ordered, price_each,
         order_date, purchase_address, month
  FROM staged GROUP BY ALL
)
"""

_LINE_TIME = rf"""
CASE WHEN regexp_matches(order_date, '{_TIME_RE}')
     THEN try_strptime(trim(order_date, E' \t\n\r\f\v'), '%m/%d/%y %H:%M') END
"""

CUSTOMER_BUYING_PATTERNS = _COPIES_REMOVED + f"""
, c AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders, CAST(sum(quantity_ordered) AS BIGINT) AS units,
         sum(quantity_ordered * price_each) AS revenue,
         CAST(sum(quantity_ordered * CAST(price_each * 100 AS BIGINT)) AS BIGINT) AS cents,
         min({_LINE_TIME}) AS first_order, max({_LINE_TIME}) AS last_order
  FROM lines JOIN order_accounts USING (order_id) WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, orders, units, revenue, {_ratio("units * 100", "orders", 2)} AS units_per_order,
       {_ratio("cents", "orders", 2)} AS revenue_per_order, first_order, last_order
FROM c
"""

CUSTOMER_RETENTION = _BASE + f"""
, o AS (
  SELECT customer_id, date_trunc('month', order_date) AS month, quantity_ordered * price_each AS amount,
         date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS cohort
  FROM sales JOIN order_accounts USING (order_id) WHERE customer_id IS NOT NULL
), cells AS (
  SELECT CAST(cohort AS DATE) AS cohort, CAST(datediff('month', cohort, month) AS INTEGER) AS months_since,
         count(DISTINCT customer_id) AS customers, count(*) AS orders, sum(amount) AS revenue
  FROM o GROUP BY 1, 2
), joined AS (SELECT cohort, customers AS size FROM cells WHERE months_since = 0)
SELECT cohort, months_since, customers, orders, revenue,
       {_ratio("customers * 10000", "size", 2)} AS percent
FROM cells JOIN joined USING (cohort) ORDER BY cohort, months_since
"""

PRODUCT_PAIRS_BOUGHT_TOGETHER = _BASE + """
, held AS (SELECT DISTINCT order_id, product FROM staged WHERE order_id <> '')
, n AS (SELECT product, count(*) AS orders FROM held GROUP BY product)
, pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product < b.product GROUP BY 1, 2
)
SELECT product_a, product_b, pairs.orders, na.orders AS orders_a, nb.orders AS orders_b
FROM pairs JOIN n na ON na.product = product_a JOIN n nb ON nb.product = product_b
"""

REVENUE_CHANGE_DRIVERS = _BASE + f"""
, months AS (
  SELECT month, lag(month) OVER (ORDER BY {_MONTH_NO}) AS month_before
  FROM (SELECT DISTINCT month FROM s WHERE month IS NOT NULL)
), totals AS (
  SELECT month, product, CAST(sum(quantity_ordered) AS BIGINT) AS units, CAST(sum(cents) AS BIGINT) AS c
  FROM s WHERE month IS NOT NULL GROUP BY 1, 2
), cells AS (
  SELECT m.month, m.month_before, t.product FROM months m JOIN totals t ON t.month = m.month OR t.month = m.month_before
  WHERE m.month_before IS NOT NULL GROUP BY ALL
), both_months AS (
  SELECT cells.month, cells.product, coalesce(a.units, 0) AS un, coalesce(a.c, 0) AS cn,
         coalesce(b.units, 0) AS ub, coalesce(b.c, 0) AS cb
  FROM cells LEFT JOIN totals a ON a.month = cells.month AND a.product = cells.product
       LEFT JOIN totals b ON b.month = month_before AND b.product = cells.product
), effects AS (
  SELECT *, CAST((cn - cb) AS DECIMAL(18,0)) * 0.01 AS revenue_change,
         CASE WHEN un > 0 AND ub > 0 THEN {_ratio("(CAST(cn AS HUGEINT) * ub - CAST(un AS HUGEINT) * cb)", "ub", 2)}
              ELSE 0 END AS price_effect
  FROM both_months
)
SELECT month, product, un - ub AS units_change, revenue_change,
       revenue_change - price_effect AS volume_effect, price_effect
FROM effects ORDER BY {_MONTH_NO}, product
"""

SALES_ANOMALIES = _BASE + """
, d AS (
  SELECT product, CAST(order_date AS DATE) AS day, CAST(sum(quantity_ordered) AS BIGINT) AS units FROM s GROUP BY 1, 2
), w AS (
  SELECT *, count(*) OVER b AS days, avg(units) OVER b AS expected, stddev_samp(units) OVER b AS deviation
  FROM d WINDOW b AS (PARTITION BY product ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT product, day, units, expected, deviation FROM w
WHERE days = 28 AND abs(units - expected) > 3 * deviation + 1e-9
"""

FORECAST_ACCURACY = _BASE + f"""
, months AS (
  SELECT month, row_number() OVER (ORDER BY {_MONTH_NO}) AS t
  FROM (SELECT DISTINCT month FROM s WHERE month IS NOT NULL)
), grid AS (
  SELECT p.product, m.month, m.t, CAST(coalesce(sum(s.quantity_ordered), 0) AS BIGINT) AS units
  FROM (SELECT DISTINCT product FROM s WHERE month IS NOT NULL) p CROSS JOIN months m
       LEFT JOIN s ON s.product = p.product AND s.month = m.month
  GROUP BY ALL
), totals AS (
  SELECT t, CAST(sum(units) AS DOUBLE) AS total FROM grid GROUP BY t
), market AS (
  SELECT t, sum(total) OVER e AS all_units, var_pop(total) OVER e / (avg(total) OVER e) ** 2 AS all_variation,
         lag(total) OVER (ORDER BY t) AS last_total
  FROM totals WINDOW e AS (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), fitted AS (
  SELECT *, sum(units) OVER e AS sold, lag(units) OVER (PARTITION BY product ORDER BY t) AS previous_units,
         var_pop(units) OVER e AS own_variance, avg(units) OVER e AS middle,
         coalesce(regr_slope(units, t) OVER e, 0) AS slope, avg(t) OVER e AS mid_t
  FROM grid WINDOW e AS (PARTITION BY product ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), weighted AS (
  SELECT *, CASE WHEN own_variance > 0 THEN own_variance / (own_variance + all_variation * middle ** 2) ELSE 0 END AS w
  FROM fitted JOIN market USING (t) WHERE t > 1 AND sold > 0
), both_forecasts AS (
  SELECT *, w * sold / all_units * last_total + (1 - w) * previous_units AS level,
         greatest(middle + CASE WHEN t > 2 THEN slope * (t - mid_t) ELSE 0 END, 0) AS trend
  FROM weighted
), missed AS (
  SELECT t, sum(round(abs(level - units) * 1000) - round(abs(trend - units) * 1000)) AS lead FROM both_forecasts GROUP BY t
), choice AS (
  SELECT t, coalesce(sum(lead) OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) > 0 AS by_trend
  FROM missed
)
SELECT month, product, units AS actual_units, previous_units,
       round(CASE WHEN by_trend THEN trend ELSE level END, 6) AS forecast_units,
       round(CASE WHEN by_trend THEN trend ELSE level END - units, 6) AS error
FROM both_forecasts JOIN choice USING (t) ORDER BY {_MONTH_NO}, product
"""

STANDARDIZE_SALES_LINES = _COPIES_REMOVED + rf"""
, tidy AS (
  SELECT *, trim(regexp_replace(product, '[ \t\n\r\f\v]+', ' ', 'g')) AS name,
         list_transform(string_split(purchase_address, ','), lambda x: trim(x, E' \t\n\r\f\v')) AS a
  FROM lines
), spelled AS (
  SELECT lower(name) AS k, name AS spelling FROM tidy GROUP BY name
  QUALIFY row_number() OVER (PARTITION BY lower(name) ORDER BY count(*) DESC, name) = 1
), pieces AS (
  SELECT *, regexp_matches(a[-1], '^[A-Z]{{2}}([ \t\n\r\f\v]+[0-9]{{5}})?$') AND len(a) >= 3 AS whole,
         regexp_extract(a[-1], '(?:^|[ \t\n\r\f\v])([A-Z]{{2}})(?:[ \t\n\r\f\v]+([0-9]{{5}}))?$', ['st', 'zip']) AS sz,
         a[-2] AS city
  FROM tidy JOIN spelled ON lower(name) = k
)
SELECT place // 1000000000 AS file_id, place % 1000000000 AS line_no, order_id, spelling AS product,
       quantity_ordered, price_each, month,
       coalesce({_LINE_TIME}, CASE WHEN regexp_full_match(trim(order_date, E' \t\n\r\f\v'),
                '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}')
                THEN try_strptime(trim(order_date, E' \t\n\r\f\v'), '%Y-%m-%d %H:%M') END) AS order_time,
       CASE WHEN whole THEN array_to_string(a[:-3], ', ') END AS street,
       CASE WHEN whole THEN {_CITY_NORM} END AS city,
       nullif(sz.st, '') AS state, nullif(sz.zip, '') AS zip_code
FROM pieces
"""


DASHBOARD_TOTALS = _BASE + _label("category", "labelled") + """
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(state) = 0 THEN 'state' END,
                 CASE WHEN grouping(label) = 0 THEN 'category' END,
                 CASE WHEN grouping(order_hour) = 0 THEN 'order_hour' END) AS grouped_by,
       month, state, label AS category, order_hour, count(DISTINCT order_id) AS orders,
       CAST(sum(quantity_ordered) AS BIGINT) AS units, sum(cents) * 0.01 AS revenue
FROM (SELECT *, CAST(hour(order_date) AS INTEGER) AS order_hour FROM geo JOIN labelled USING (product))
GROUP BY CUBE (month, state, label, order_hour)
HAVING count(*) > 0
"""


def all_queries() -> dict[str, str]:
    """Reference SQL by query name."""
    return {
        name.lower(): sql for name, sql in globals().items()
        if name.isupper() and not name.startswith("_") and isinstance(sql, str)
    }
