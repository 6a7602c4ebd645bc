"""Reference SQL (DuckDB dialect) for the mart queries, used as test oracles.

Tables are read as views named after the inputs. Divisions whose result is
rounded use exact integer arithmetic on prices scaled by 10^4, so the
half-away-from-zero rule is applied to the exact quotient.
"""

from __future__ import annotations


def _half_away_hundredths(num: str, den: str) -> str:
    """``round(num / den * 100) / 100``, half away from zero, on integers."""
    return (
        f"(sign({num}) * sign({den}) * ((2 * abs({num}) + abs({den})) // (2 * abs({den}))))"
        " / 100.0"
    )


_ACTIVE = """active AS (
  SELECT *, CAST(list_price * 10000 AS HUGEINT) AS p4,
         CAST(standard_cost * 10000 AS HUGEINT) AS c4
  FROM product
  WHERE sell_end IS NULL OR sell_end >= TIMESTAMP '2012-07-01 00:00:00'
)"""

_LINES = """lines AS (
  SELECT d.detail_id, d.order_id, d.product_id, d.quantity, d.unit_price, d.discount,
         d.line_total, h.order_date
  FROM order_detail d JOIN order_header h ON d.order_id = h.order_id
  WHERE h.order_date >= TIMESTAMP '2013-01-01 00:00:00'
)"""

_SALES = """sales AS (
  SELECT product_id, count(DISTINCT order_id) AS order_count,
         CAST(sum(quantity) AS BIGINT) AS units_sold,
         count(unit_price) AS n_price, sum(unit_price) AS s_price,
         sum(CAST(unit_price * 10000 AS HUGEINT)) AS s_price4,
         min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price,
         count(discount) AS n_disc, sum(discount) AS s_disc,
         sum(CAST(discount * 10000 AS HUGEINT)) AS s_disc4, max(discount) AS max_discount,
         sum(line_total) AS revenue, min(order_date) AS first_sale, max(order_date) AS last_sale
  FROM lines GROUP BY product_id
)"""

_STOCK = """stock_agg AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS stock_total,
         count(DISTINCT location_id) AS location_count
  FROM inventory GROUP BY product_id
)"""

_FACTS = """facts AS (
  SELECT a.*, s.order_count AS s_order_count, s.units_sold AS s_units_sold, s.n_price,
         s.s_price4, s.min_unit_price, s.max_unit_price, s.n_disc, s.s_disc4, s.max_discount,
         s.revenue AS s_revenue, s.first_sale, s.last_sale,
         COALESCE(i.stock_total, 0) AS stock, COALESCE(i.location_count, 0) AS location_count
  FROM active a
  LEFT JOIN sales s ON a.product_id = s.product_id
  LEFT JOIN stock_agg i ON a.product_id = i.product_id
)"""

_MARGIN_PCT = f"CASE WHEN p4 <> 0 THEN {_half_away_hundredths('10000 * (p4 - c4)', 'p4')} END"
_DISC_MIN = f"CASE WHEN p4 <> 0 THEN {_half_away_hundredths('3000 * (p4 - c4)', 'p4')} END"
_DISC_MAX = f"CASE WHEN p4 <> 0 THEN {_half_away_hundredths('7000 * (p4 - c4)', 'p4')} END"

_METRICS = f"""metrics AS (
  SELECT *,
    CAST(round(list_price - standard_cost, 2) AS DOUBLE) AS margin_amount,
    {_MARGIN_PCT} AS margin_pct,
    CAST(round(CAST(stock AS DECIMAL(20,0)) * standard_cost, 2) AS DOUBLE) AS stock_value_cost,
    CAST(round(CAST(stock AS DECIMAL(20,0)) * list_price, 2) AS DOUBLE) AS stock_value_list,
    CAST(round_even(CAST(stock AS DECIMAL(20,0)) * list_price, 2) AS DOUBLE) AS revenue_potential,
    CASE WHEN discontinued IS NOT NULL THEN 'Descontinuado'
         WHEN sell_start > TIMESTAMP '2014-07-01 00:00:00' THEN 'Proximo_Lanzamiento'
         WHEN sell_end < TIMESTAMP '2014-07-01 00:00:00' THEN 'Fuera_Catalogo'
         WHEN stock = 0 THEN 'Sin_Stock'
         WHEN stock <= 50 THEN 'Stock_Bajo'
         WHEN stock <= 200 THEN 'Stock_Medio'
         ELSE 'Stock_Alto' END AS inventory_status,
    CASE WHEN COALESCE(make_flag, false) THEN 'Fabricado_Interno'
         ELSE 'Comprado_Externo' END AS acquisition_type,
    COALESCE(s_order_count, 0) AS order_count,
    COALESCE(s_units_sold, 0) AS units_sold,
    COALESCE({_half_away_hundredths('s_price4', '100 * n_price')}, 0.0) AS avg_sold_price,
    COALESCE(CAST(round(min_unit_price, 2) AS DOUBLE), 0.0) AS min_sold_price,
    COALESCE(CAST(round(max_unit_price, 2) AS DOUBLE), 0.0) AS max_sold_price,
    COALESCE(CAST(round(s_revenue, 2) AS DOUBLE), 0.0) AS revenue,
    COALESCE({_half_away_hundredths('s_disc4', 'n_disc')}, 0.0) AS avg_discount_pct,
    COALESCE(CAST(round(max_discount * 100, 2) AS DOUBLE), 0.0) AS max_discount_pct,
    {_DISC_MIN} AS suggested_min_discount_pct,
    {_DISC_MAX} AS suggested_max_discount_pct,
    CASE WHEN stock = 0 THEN CAST(0 AS BIGINT)
         WHEN stock = 1 THEN NULL
         ELSE CAST(sign(COALESCE(s_units_sold, 0)) * sign(stock)
                   * (abs(COALESCE(s_units_sold, 0)) // abs(stock)) AS BIGINT) END
      AS rotation_index,
    CAST(date_diff('day', CAST(last_sale AS DATE), DATE '2014-07-01') AS INTEGER)
      AS days_since_last_sale,
    CAST(sell_start AS DATE) AS sell_start_date,
    CAST(sell_end AS DATE) AS sell_end_date,
    CAST(discontinued AS DATE) AS discontinued_date,
    CAST(first_sale AS DATE) AS first_sale_date,
    CAST(last_sale AS DATE) AS last_sale_date,
    CASE WHEN COALESCE(s_order_count, 0) >= 100 AND stock >= 100 THEN 'Estrella'
         WHEN COALESCE(s_order_count, 0) >= 100 AND stock < 100 THEN 'Alta_Demanda_Bajo_Stock'
         WHEN COALESCE(s_order_count, 0) < 50 AND stock >= 200 THEN 'Sobrestockeado'
         WHEN COALESCE(s_order_count, 0) = 0 THEN 'Sin_Ventas'
         ELSE 'Normal' END AS sales_class,
    CASE WHEN p4 <> 0 AND 2 * (p4 - c4) * sign(p4) >= abs(p4) THEN 'Margen_Alto'
         WHEN p4 <> 0 AND 10 * (p4 - c4) * sign(p4) >= 3 * abs(p4) THEN 'Margen_Medio'
         ELSE 'Margen_Bajo' END AS margin_class
  FROM facts
)"""

_PRICED = """priced AS (
  SELECT *,
    round_even(CAST(list_price AS DOUBLE) * (1.0::DOUBLE - suggested_min_discount_pct / 100.0::DOUBLE)
               * 100, 0) / 100 AS price_at_min_discount,
    round_even(CAST(list_price AS DOUBLE) * (1.0::DOUBLE - suggested_max_discount_pct / 100.0::DOUBLE)
               * 100, 0) / 100 AS price_at_max_discount
  FROM metrics
)"""

_MART = """mart AS (
  SELECT *,
    round_even((price_at_min_discount - CAST(standard_cost AS DOUBLE)) * 100, 0) / 100
      AS profit_at_min_discount,
    round_even((price_at_max_discount - CAST(standard_cost AS DOUBLE)) * 100, 0) / 100
      AS profit_at_max_discount,
    round_even((margin_pct * 0.3::DOUBLE + stock / 100 * 0.2::DOUBLE
                + rotation_index * 10 * 0.3::DOUBLE
                + (100 - COALESCE(days_since_last_sale, 365)) / 100 * 0.2::DOUBLE) * 100, 0) / 100
      AS priority_score
  FROM priced
)"""

_MART_WITH = (
    "WITH "
    + ",\n".join([_ACTIVE, _LINES, _SALES, _STOCK, _FACTS, _METRICS, _PRICED, _MART])
    + "\n"
)

MART_COLUMN_LIST = """product_id, product_code, name, category, subcategory, color, size, weight,
  size_unit, product_line, product_class, style, standard_cost, list_price, margin_amount,
  margin_pct, stock, stock_value_cost, stock_value_list, location_count, inventory_status,
  acquisition_type, days_to_manufacture, reorder_point, safety_stock, order_count, units_sold,
  avg_sold_price, min_sold_price, max_sold_price, revenue, avg_discount_pct, max_discount_pct,
  suggested_min_discount_pct, suggested_max_discount_pct, rotation_index, days_since_last_sale,
  sell_start_date, sell_end_date, discontinued_date, first_sale_date, last_sale_date,
  sales_class, margin_class, price_at_min_discount, price_at_max_discount,
  profit_at_min_discount, profit_at_max_discount, revenue_potential, priority_score"""

_DIMS = """dims AS (
  SELECT m.*, sc.name AS subcategory, c.name AS category, u.name AS size_unit
  FROM mart m
  LEFT JOIN product_subcategory sc ON m.subcategory_id = sc.subcategory_id
  LEFT JOIN product_category c ON sc.category_id = c.category_id
  LEFT JOIN unit_measure u ON m.size_unit_code = u.unit_code
)"""

_FULL_WITH = _MART_WITH.rstrip("\n") + ",\n" + _DIMS + ",\n" + f"""full_mart AS (
  SELECT {MART_COLUMN_LIST} FROM dims
)
"""


def _mart_select(columns: str) -> str:
    return _MART_WITH + f"SELECT {columns} FROM mart"


ACTIVE_PRODUCTS_SQL = "WITH " + _ACTIVE + "\nSELECT product_id, sell_start, sell_end FROM active"

SALES_LINES_SINCE_SQL = "WITH " + _LINES + "\nSELECT * FROM lines"

SALES_HISTORY_SQL = (
    "WITH "
    + _LINES
    + ",\n"
    + _SALES
    + """
SELECT product_id, order_count, units_sold,
  CAST(s_price AS DOUBLE) / n_price AS avg_unit_price, min_unit_price, max_unit_price,
  CAST(s_disc AS DOUBLE) / n_disc AS avg_discount, max_discount,
  CAST(revenue AS DECIMAL(38,6)) AS revenue, first_sale, last_sale
FROM sales"""
)

INVENTORY_TOTALS_SQL = "WITH " + _STOCK + "\nSELECT * FROM stock_agg"

PRODUCT_FACTS_SQL = (
    "WITH "
    + ",\n".join([_LINES, _SALES, _STOCK])
    + """
SELECT p.product_id, s.order_count, s.units_sold, CAST(s.revenue AS DECIMAL(38,6)) AS revenue,
       i.stock_total, i.location_count
FROM product p
LEFT JOIN sales s ON p.product_id = s.product_id
LEFT JOIN stock_agg i ON p.product_id = i.product_id"""
)

PRODUCT_DIMENSIONS_SQL = """SELECT p.product_id, p.subcategory_id, sc.name AS subcategory,
  c.name AS category, u.name AS size_unit
FROM product p
LEFT JOIN product_subcategory sc ON p.subcategory_id = sc.subcategory_id
LEFT JOIN product_category c ON sc.category_id = c.category_id
LEFT JOIN unit_measure u ON p.size_unit_code = u.unit_code"""

PRODUCT_ATTRIBUTES_SQL = (
    _FULL_WITH
    + """SELECT product_id, product_code, name, category, subcategory, color, size, weight,
  size_unit, product_line, product_class, style, acquisition_type, days_to_manufacture,
  reorder_point, safety_stock, sell_start_date, sell_end_date, discontinued_date
FROM full_mart"""
)

GROSS_MARGIN_SQL = _mart_select("product_id, margin_amount, margin_pct")
INVENTORY_VALUATION_SQL = _mart_select(
    "product_id, stock, location_count, stock_value_cost, stock_value_list"
)
INVENTORY_STATUS_SQL = _mart_select("product_id, stock, inventory_status")
SALES_METRICS_SQL = _mart_select(
    "product_id, order_count, units_sold, avg_sold_price, min_sold_price, max_sold_price,"
    " revenue, avg_discount_pct, max_discount_pct"
)
DISCOUNT_BAND_SQL = _mart_select(
    "product_id, suggested_min_discount_pct, suggested_max_discount_pct"
)
ROTATION_INDEX_SQL = _mart_select("product_id, units_sold, stock, rotation_index")
SALE_RECENCY_SQL = _mart_select(
    "product_id, days_since_last_sale, first_sale_date, last_sale_date, sell_start_date,"
    " sell_end_date, discontinued_date"
)
SALES_CLASS_SQL = _mart_select("product_id, order_count, stock, sales_class")
MARGIN_CLASS_SQL = _mart_select("product_id, margin_class")
DISCOUNTED_PRICES_SQL = _mart_select(
    "product_id, price_at_min_discount, price_at_max_discount"
)
UNIT_PROFIT_SQL = _mart_select("product_id, profit_at_min_discount, profit_at_max_discount")
REVENUE_POTENTIAL_SQL = _mart_select("product_id, revenue_potential")
PRIORITY_SCORE_SQL = _mart_select("product_id, priority_score")

CATALOG_MART_SQL = _FULL_WITH + "SELECT * FROM full_mart"

CATALOG_SUMMARY_SQL = (
    _FULL_WITH
    + """SELECT count(*) AS product_count,
  count(*) FILTER (WHERE stock > 0) AS in_stock_count,
  CAST(sum(CAST(stock_value_cost AS DECIMAL(30,2))) AS DOUBLE) AS total_value_cost,
  CAST(sum(CAST(stock_value_list AS DECIMAL(30,2))) AS DOUBLE) AS total_value_list,
  CAST(sum(CAST(margin_pct AS DECIMAL(30,2))) AS DOUBLE) / count(margin_pct) AS mean_margin_pct,
  CAST(sum(CAST(avg_discount_pct AS DECIMAL(30,2))) AS DOUBLE) / count(*) AS mean_discount_pct
FROM full_mart"""
)

CLASS_COUNTS_SQL = (
    _FULL_WITH
    + """, facets AS (
  SELECT 'sales_class' AS facet, sales_class AS label FROM full_mart
  UNION ALL SELECT 'margin_class', margin_class FROM full_mart
)
SELECT facet, label, count(*) AS product_count FROM facets GROUP BY facet, label"""
)

CATALOG_RANKED_SQL = (
    _FULL_WITH
    + """SELECT CAST(row_number() OVER (ORDER BY revenue DESC, stock DESC, product_id) AS INTEGER)
  AS position, product_id, revenue, stock
FROM full_mart"""
)

TOP_PRODUCTS_SQL = (
    _FULL_WITH
    + """SELECT CAST(row_number() OVER (ORDER BY revenue DESC, stock DESC, product_id) AS INTEGER)
  AS position, product_id, name, category, revenue, stock, margin_pct, priority_score
FROM full_mart ORDER BY revenue DESC, stock DESC, product_id LIMIT 5"""
)

CATALOG_REPORT_SQL = (
    _FULL_WITH
    + """, summary AS (
  SELECT count(*) AS product_count,
    count(*) FILTER (WHERE stock > 0) AS in_stock_count,
    CAST(sum(CAST(stock_value_cost AS DECIMAL(30,2))) AS DOUBLE) AS total_value_cost,
    CAST(sum(CAST(stock_value_list AS DECIMAL(30,2))) AS DOUBLE) AS total_value_list,
    CAST(sum(CAST(margin_pct AS DECIMAL(30,2))) AS DOUBLE) / count(margin_pct) AS mean_margin_pct,
    CAST(sum(CAST(avg_discount_pct AS DECIMAL(30,2))) AS DOUBLE) / count(*) AS mean_discount_pct
  FROM full_mart
), facets AS (
  SELECT 'sales_class' AS facet, sales_class AS label FROM full_mart
  UNION ALL SELECT 'margin_class', margin_class FROM full_mart
), ranked AS (
  SELECT row_number() OVER (ORDER BY revenue DESC, stock DESC, product_id) AS position,
         product_id, revenue
  FROM full_mart
)
SELECT 'summary' AS section, 'product_count' AS metric, CAST(product_count AS DOUBLE) AS value
  FROM summary
UNION ALL SELECT 'summary', 'in_stock_count', CAST(in_stock_count AS DOUBLE) FROM summary
UNION ALL SELECT 'summary', 'total_value_cost', total_value_cost FROM summary
UNION ALL SELECT 'summary', 'total_value_list', total_value_list FROM summary
UNION ALL SELECT 'summary', 'mean_margin_pct', mean_margin_pct FROM summary
UNION ALL SELECT 'summary', 'mean_discount_pct', mean_discount_pct FROM summary
UNION ALL SELECT 'class', facet || ':' || label, CAST(count(*) AS DOUBLE) FROM facets
  GROUP BY facet, label
UNION ALL SELECT 'top', 'top' || position || ':' || product_id, revenue FROM ranked
  WHERE position <= 5"""
)

CSV_CHUNKED_EXPORT_SQL = (
    _FULL_WITH
    + """, ranked AS (
  SELECT product_id,
         row_number() OVER (ORDER BY revenue DESC, stock DESC, product_id) - 1 AS pos
  FROM full_mart
)
SELECT product_id, CAST(pos // 10000 + 1 AS INTEGER) AS chunk,
       CAST(pos % 10000 + 1 AS INTEGER) AS line
FROM ranked"""
)
