"""Reference SQL (DuckDB dialect) for the stored-order reports, used as test oracles."""

from __future__ import annotations

_STORED = """WITH stored AS (
  SELECT * FROM order_records
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY TRY_CAST(created_at AS TIMESTAMP) DESC NULLS LAST, created_at DESC NULLS LAST,
             (order_json IS NOT NULL) DESC, order_json DESC NULLS LAST,
             customer_name DESC NULLS LAST, customer_phone DESC NULLS LAST,
             customer_email DESC NULLS LAST, customer_address DESC NULLS LAST,
             total_amount DESC NULLS LAST, total_items DESC NULLS LAST, status DESC NULLS LAST) = 1
)
"""

_PARSED = (
    _STORED.rstrip("\n")
    + """, parsed AS (
  SELECT order_id, from_json(order_json,
    '{"status": "VARCHAR", "items": [{"name": "VARCHAR", "color": "VARCHAR", "size": "VARCHAR",
      "price": "DOUBLE", "quantity": "INTEGER", "subtotal": "DOUBLE"}]}') AS doc
  FROM stored
  WHERE order_json IS NOT NULL AND json_valid(order_json) AND json_type(order_json) = 'OBJECT'
)
"""
)

ORDER_LINES_SQL = (
    _PARSED
    + """SELECT order_id, CAST(i AS INTEGER) AS line_no, doc.items[i].name AS name,
  doc.items[i].color AS color, doc.items[i].size AS size, doc.items[i].price AS price,
  doc.items[i].quantity AS quantity, doc.items[i].subtotal AS subtotal, upper(doc.status) AS status
FROM parsed, range(1, COALESCE(len(doc.items), 0) + 1) t(i)"""
)

ORDER_STATS_SQL = (
    _STORED
    + """SELECT count(*) AS order_count,
  count(*) FILTER (WHERE starts_with(created_at, '2014-06-30')) AS orders_today,
  COALESCE(CAST(sum(COALESCE(TRY_CAST(total_amount AS DECIMAL(38,10)), 0)) AS DOUBLE), 0.0)
    AS total_sales,
  CASE WHEN count(*) > 0 THEN
    CAST(sum(COALESCE(TRY_CAST(total_amount AS DECIMAL(38,10)), 0)) AS DOUBLE) / count(*) END
    AS avg_ticket
FROM stored WHERE starts_with(order_id, 'ORD-')"""
)

ORDERS_BY_DATE_SQL = (
    _STORED
    + """SELECT DISTINCT CAST(TRY_STRPTIME(substring(created_at, 1, 10), '%Y-%m-%d') AS DATE)
  AS order_date, order_id
FROM stored WHERE TRY_STRPTIME(substring(created_at, 1, 10), '%Y-%m-%d') IS NOT NULL"""
)

ORDERS_BY_CUSTOMER_SQL = (
    _STORED
    + """SELECT DISTINCT replace(lower(customer_name), ' ', '_') AS customer_key, order_id
FROM stored WHERE customer_name IS NOT NULL"""
)

ORDERS_BY_AMOUNT_SQL = (
    _STORED
    + """SELECT CAST(row_number() OVER (ORDER BY TRY_CAST(total_amount AS DOUBLE), order_id) AS INTEGER)
  AS position, order_id, TRY_CAST(total_amount AS DOUBLE) AS amount
FROM stored WHERE TRY_CAST(total_amount AS DOUBLE) IS NOT NULL"""
)

ORDER_LISTING_SQL = (
    _STORED
    + """SELECT CAST(row_number() OVER (ORDER BY order_id DESC) AS INTEGER) AS position, order_id,
  customer_name, total_amount, substring(created_at, 1, 19) AS created_at_text
FROM stored WHERE starts_with(order_id, 'ORD-')"""
)

CONFIRMATION_INTENT_SQL = """SELECT conv_id, turn,
  COALESCE(lower(text) LIKE '%sí%' OR lower(text) LIKE '%si%' OR lower(text) LIKE '%confirmo%'
    OR lower(text) LIKE '%ok%' OR lower(text) LIKE '%dale%' OR lower(text) LIKE '%yes%'
    OR lower(text) LIKE '%afirmativo%' OR lower(text) LIKE '%correcto%', false) AS is_confirmation
FROM conversations WHERE role = 'user'"""

RECENT_TURNS_SQL = """SELECT conv_id, turn, role, text FROM conversations
QUALIFY row_number() OVER (PARTITION BY conv_id ORDER BY turn DESC, role NULLS FIRST, text NULLS FIRST) <= 20"""
