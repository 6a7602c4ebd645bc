"""Reference SQL (DuckDB dialect) for the sales analysis, used as test oracles."""

_PAIRS = """WITH items AS (
  SELECT DISTINCT d.order_id, d.product_id FROM order_detail d JOIN order_header h USING (order_id)
  WHERE h.order_date >= TIMESTAMP '2013-01-01'
), orders AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id
), pairs AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*) AS together
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id
  GROUP BY ALL
), rated AS (
  SELECT p.*, a.n + b.n - together AS either, together / (a.n + b.n - together) AS similarity
  FROM pairs p JOIN orders a USING (product_id) JOIN orders b ON b.product_id = companion_id
)
"""

BOUGHT_TOGETHER_SQL = _PAIRS + """SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, companion_id) AS INTEGER) AS rank,
  companion_id, together, similarity
FROM rated QUALIFY rank <= 5"""

MONTHLY_SALES_SQL = """WITH lines AS (
  SELECT CAST(date_trunc('month', h.order_date) AS DATE) AS month, COALESCE(c.name, 'Sin_Categoria') AS category,
    d.order_id, d.quantity, d.line_total
  FROM order_detail d JOIN order_header h USING (order_id) LEFT JOIN product p USING (product_id)
  LEFT JOIN product_subcategory s ON s.subcategory_id = p.subcategory_id
  LEFT JOIN product_category c ON c.category_id = s.category_id
), sums AS (
  SELECT month, false AS is_total, category, count(DISTINCT order_id) AS order_count, sum(quantity) AS units, sum(line_total) AS revenue
  FROM lines GROUP BY ALL
  UNION ALL SELECT month, true, 'Total', count(DISTINCT order_id), sum(quantity), sum(line_total) FROM lines GROUP BY ALL
), calendar AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM sums
), filled AS (
  SELECT month, is_total, category, COALESCE(order_count, 0) AS order_count, COALESCE(units, 0) AS units, COALESCE(revenue, 0) AS revenue
  FROM calendar CROSS JOIN (SELECT DISTINCT is_total, category FROM sums) LEFT JOIN sums USING (month, is_total, category)
)
SELECT n.*, 100.0 * CAST(n.revenue - e.revenue AS DOUBLE) / CAST(NULLIF(e.revenue, 0) AS DOUBLE) AS growth_pct
FROM filled n LEFT JOIN filled e ON e.month = n.month - INTERVAL 12 MONTH AND e.is_total = n.is_total AND e.category = n.category"""

CUSTOMER_OFFERS_SQL = _PAIRS.rstrip() + """, listed AS (
  SELECT * FROM rated QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, companion_id) <= 20
), bought AS (
  SELECT DISTINCT h.customer_id, i.product_id FROM items i JOIN order_header h USING (order_id)
), scored AS (
  SELECT b.customer_id, l.companion_id AS product_id, CAST(sum((1000000 * together) // either) AS DECIMAL(32, 0)) * 0.000001 AS score
  FROM bought b JOIN listed l USING (product_id)
  WHERE l.companion_id IN (SELECT product_id FROM product WHERE sell_end IS NULL OR sell_end >= TIMESTAMP '2012-07-01')
  GROUP BY ALL
)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INTEGER) AS rank, product_id, score
FROM scored ANTI JOIN bought USING (customer_id, product_id) QUALIFY rank <= 5"""

STOCK_ALLOCATION_SQL = """WITH lines AS (
  SELECT DISTINCT ON (d.detail_id) d.detail_id, d.order_id, d.product_id, d.quantity, greatest(d.quantity, 0) AS wanted, h.order_date
  FROM order_detail d JOIN order_header h USING (order_id) WHERE h.status IN (1, 2, 3)
), stock AS (SELECT product_id, greatest(sum(quantity), 0) AS total FROM inventory GROUP BY product_id
), served AS (
  SELECT l.*, greatest(least(wanted, COALESCE(total, 0) - (sum(wanted) OVER w - wanted)), 0) AS allotted
  FROM lines l LEFT JOIN stock USING (product_id)
  WINDOW w AS (PARTITION BY product_id ORDER BY order_date, order_id, detail_id ROWS UNBOUNDED PRECEDING)
)
SELECT detail_id, order_id, product_id, quantity, CAST(allotted AS BIGINT) AS allotted, CAST(wanted - allotted AS BIGINT) AS missing,
  max(wanted - allotted) OVER (PARTITION BY order_id) = 0 AS order_complete
FROM served"""
