"""Reference SQL (DuckDB dialect) for the catalogue cleaning queries, used as test oracles."""

from __future__ import annotations

# Python's str.isspace() set: Unicode separators plus the ASCII controls it counts.
_SPACE = r"[\p{Z}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]"


def _title(col: str) -> str:
    stripped = f"regexp_replace({col}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"
    return (
        f"array_to_string(list_transform(regexp_extract_all({stripped}, '(\\p{{L}}+|\\P{{L}}+)'),"
        " lambda r: CASE WHEN regexp_matches(r, '^\\p{L}') THEN upper(substring(r, 1, 1))"
        " || lower(substring(r, 2)) ELSE r END), '')"
    )


_CLEAN = f"""WITH firsts AS (
  SELECT * FROM catalog_rows
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_no) = 1
), complete AS (
  SELECT * FROM firsts
  WHERE product_id IS NOT NULL AND product_code IS NOT NULL AND name IS NOT NULL
    AND category IS NOT NULL AND subcategory IS NOT NULL AND list_price IS NOT NULL
), cleaned AS (
  SELECT row_no, product_id, product_code, {_title('name')} AS name,
         {_title('category')} AS category, {_title('subcategory')} AS subcategory, color, size,
         list_price, standard_cost, margin_pct, stock, units_sold, order_count, priority_score,
         sales_class, margin_class, exported_at
  FROM complete WHERE list_price > 0
)
"""

DEDUP_KEEP_FIRST_SQL = """SELECT row_no, product_id FROM catalog_rows
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_no) = 1"""

DROP_INCOMPLETE_SQL = """SELECT row_no, product_id FROM catalog_rows
WHERE product_id IS NOT NULL AND product_code IS NOT NULL AND name IS NOT NULL
  AND category IS NOT NULL AND subcategory IS NOT NULL AND list_price IS NOT NULL"""

TITLE_CASE_COLUMNS_SQL = f"""SELECT row_no, {_title('name')} AS name, {_title('category')} AS category,
  {_title('subcategory')} AS subcategory
FROM catalog_rows"""

VALIDATED_CATALOG_SQL = _CLEAN + "SELECT * FROM cleaned"

PRICE_COST_RATIO_SQL = (
    _CLEAN
    + """SELECT product_id,
  list_price / CASE WHEN standard_cost = 0 THEN 1.0 ELSE standard_cost END AS price_cost_ratio
FROM cleaned"""
)

DENSE_ITEM_IDS_SQL = (
    _CLEAN
    + """SELECT CAST(row_number() OVER (ORDER BY row_no) - 1 AS BIGINT) AS item_id, product_id, row_no
FROM cleaned"""
)

_EDGES = """edges AS (
  SELECT round(quantile_cont(units_sold, 0.2), 6) AS e1, round(quantile_cont(units_sold, 0.4), 6) AS e2,
         round(quantile_cont(units_sold, 0.6), 6) AS e3, round(quantile_cont(units_sold, 0.8), 6) AS e4
  FROM cleaned
), bucketed AS (
  SELECT c.product_id, c.units_sold,
    CASE WHEN c.units_sold IS NULL THEN NULL ELSE CAST(
      (CASE WHEN c.units_sold > e1 THEN 1 ELSE 0 END) + (CASE WHEN c.units_sold > e2 THEN 1 ELSE 0 END)
      + (CASE WHEN c.units_sold > e3 THEN 1 ELSE 0 END) + (CASE WHEN c.units_sold > e4 THEN 1 ELSE 0 END)
      AS INTEGER) END AS bucket
  FROM cleaned c, edges
)"""

SALES_VELOCITY_SQL = (
    _CLEAN.rstrip("\n")
    + ",\n"
    + _EDGES
    + """
SELECT product_id, units_sold, bucket,
  ['Muy_Lenta', 'Lenta', 'Media', 'Rápida', 'Muy_Rápida'][bucket + 1] AS sales_velocity
FROM bucketed"""
)

_DESCRIPTION = """concat_ws(' ',
  COALESCE(CASE category WHEN 'Bikes' THEN 'bicicleta' WHEN 'Accessories' THEN 'accesorio'
    WHEN 'Clothing' THEN 'ropa' WHEN 'Components' THEN 'componente' END, lower(category)),
  COALESCE(CASE subcategory WHEN 'Mountain Bikes' THEN 'de montaña' WHEN 'Road Bikes' THEN 'de ruta'
    WHEN 'Touring Bikes' THEN 'de turismo' WHEN 'Helmets' THEN 'casco' WHEN 'Gloves' THEN 'guantes'
    WHEN 'Jerseys' THEN 'jersey' END, lower(subcategory)),
  name,
  CASE WHEN color IS NOT NULL THEN 'color ' || COALESCE(CASE color WHEN 'Black' THEN 'negro'
    WHEN 'White' THEN 'blanco' WHEN 'Red' THEN 'rojo' WHEN 'Blue' THEN 'azul'
    WHEN 'Yellow' THEN 'amarillo' WHEN 'Silver' THEN 'plateado' END, lower(color)) END,
  CASE WHEN size IS NOT NULL THEN 'talla ' || size END,
  lower(sales_class))"""

PRODUCT_DESCRIPTION_SQL = _CLEAN + f"SELECT product_id, {_DESCRIPTION} AS description FROM cleaned"

_SERVING = (
    _CLEAN.rstrip("\n")
    + f""", serving AS (
  SELECT CAST(row_number() OVER (ORDER BY row_no) - 1 AS BIGINT) AS item_id, product_id,
         product_code, name, category, subcategory, list_price, COALESCE(stock, 0) AS stock,
         COALESCE(margin_pct, 0.0) AS margin_pct, {_DESCRIPTION} AS description, color, size,
         sales_class
  FROM cleaned
)
"""
)

CATEGORY_MEMBERS_SQL = (
    _SERVING
    + """SELECT DISTINCT 'category' AS facet, category AS value, item_id FROM serving
UNION ALL SELECT DISTINCT 'subcategory', subcategory, item_id FROM serving"""
)

PRODUCT_SAMPLE_SQL = (
    _SERVING
    + """SELECT r.item_id, s.item_id IS NOT NULL AS found, s.name, s.list_price,
  substring(s.description, 1, 50) AS description_head
FROM (SELECT CAST(range AS BIGINT) AS item_id FROM range(10)) r
LEFT JOIN serving s ON r.item_id = s.item_id"""
)

PRODUCTS_BY_PRICE_SQL = (
    _SERVING
    + """SELECT CAST(row_number() OVER (ORDER BY list_price, item_id) AS INTEGER) AS position,
  item_id, product_id, list_price
FROM serving"""
)
