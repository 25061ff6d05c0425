"""Shared pieces of the reference SQL (DuckDB dialect) that tests compare the
jobs with.  Each piece restates a parsing rule independently of Spark."""


def day_first(col: str) -> str:
    """Day-first ``d-M-yyyy`` text as DATE; NULL unless a real date."""
    return (f"(CASE WHEN regexp_matches(trim({col}), '^[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}$') "
            f"THEN CAST(try_strptime(trim({col}), '%d-%m-%Y') AS DATE) END)")


def iso(col: str) -> str:
    return (f"(CASE WHEN regexp_matches(trim({col}), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN CAST(try_strptime(trim({col}), '%Y-%m-%d') AS DATE) END)")


def plain_money(col: str) -> str:
    """Trimmed plain decimal text as DECIMAL(18,2); anything else NULL."""
    return (f"(CASE WHEN regexp_matches(trim({col}), '^-?[0-9]+([.][0-9]+)?$') "
            f"THEN CAST(trim({col}) AS DECIMAL(18,2)) END)")


PACKAGE_TERMS = """
  SELECT DISTINCT name,
         first_value(duration) OVER (PARTITION BY name ORDER BY _seq) AS duration,
         first_value(price) OVER (PARTITION BY name ORDER BY _seq DESC) AS price,
         min(_seq) OVER (PARTITION BY name) AS package_order
  FROM packages"""


def membership_status(as_of: str = "2025-12-31 12:00:00") -> str:
    """Status of every member at ``as_of`` (a CTE body)."""
    day = as_of[:10]
    return f"""
  WITH terms AS ({PACKAGE_TERMS}),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY _seq DESC) AS rn FROM payments),
  last AS (SELECT member_id, member_name, package, amount, date FROM ranked WHERE rn = 1),
  calc AS (
    SELECT l.*, {day_first('l.date')} AS payment_date, t.duration,
           CAST({day_first('l.date')} + to_months(t.duration) AS DATE) AS expiry_date
    FROM last l LEFT JOIN terms t ON t.name = l.package),
  dd AS (SELECT *, CAST(floor(epoch(CAST(expiry_date AS TIMESTAMP) - TIMESTAMP '{as_of}') / 86400) AS BIGINT) AS d
         FROM calc)
  SELECT m.member_id,
         CASE WHEN c.member_id IS NOT NULL THEN c.member_name ELSE m.name END AS member_name,
         CASE WHEN c.member_id IS NOT NULL THEN c.package ELSE m.package END AS package,
         CAST(CASE WHEN c.member_id IS NOT NULL THEN c.amount ELSE coalesce(tp.price, 0) END AS DECIMAL(18,2)) AS amount,
         CASE WHEN c.member_id IS NOT NULL THEN c.payment_date ELSE DATE '{day}' END AS payment_date,
         c.expiry_date,
         CAST(CASE WHEN c.member_id IS NOT NULL THEN greatest(0, c.d) ELSE 0 END AS INTEGER) AS remaining_days,
         CASE WHEN c.member_id IS NOT NULL AND c.d > 0 THEN 'Paid' ELSE 'Pending' END AS status
  FROM members m
  LEFT JOIN dd c ON c.member_id = m.member_id
  LEFT JOIN terms tp ON tp.name = m.package
  WHERE c.member_id IS NULL OR c.d IS NOT NULL"""


def member_visits(events: str = "attendance_events", people: str = "members", key: str = "member_id") -> str:
    """One visit per known person and day (a CTE body)."""
    return f"""
  WITH ev AS (SELECT DISTINCT event_id, {key}, ts, action, CAST(ts AS DATE) AS visit_date
              FROM {events} WHERE action IN ('check_in', 'check_out') AND {key} IS NOT NULL),
  ci AS (SELECT {key}, visit_date, ts AS ci_ts, event_id AS ci_id FROM (
           SELECT *, row_number() OVER (PARTITION BY {key}, visit_date ORDER BY ts, event_id) AS rn
           FROM ev WHERE action = 'check_in') WHERE rn = 1),
  co AS (SELECT {key}, visit_date, ts AS co_ts FROM (
           SELECT ev.*, row_number() OVER (PARTITION BY ev.{key}, ev.visit_date ORDER BY ev.ts, ev.event_id) AS rn
           FROM ev JOIN ci ON ev.{key} = ci.{key} AND ev.visit_date = ci.visit_date
           WHERE ev.action = 'check_out' AND (ev.ts > ci.ci_ts OR (ev.ts = ci.ci_ts AND ev.event_id > ci.ci_id)))
         WHERE rn = 1)
  SELECT ci.{key}, ci.visit_date, ci.ci_ts AS check_in, co.co_ts AS check_out
  FROM ci LEFT JOIN co ON ci.{key} = co.{key} AND ci.visit_date = co.visit_date
  WHERE ci.{key} IN (SELECT {key} FROM {people})"""


PRICE_LIST = """
  SELECT 'R_' || CAST(id AS VARCHAR) AS sku, stock_type AS name,
         CAST(cost_per_serving + profit_per_serving AS DECIMAL(18,2)) AS price, 'item' AS kind
  FROM inventory
  UNION ALL
  SELECT 'C_' || CAST(product_id AS VARCHAR), product_name, CAST(final_price AS DECIMAL(18,2)), 'product'
  FROM custom_products"""

RESOLVED_LINES = """
  WITH clicks AS (SELECT sale_id, sku, quantity, lower(action) AS act, _seq FROM cart_events
                  WHERE sku IS NOT NULL AND trim(sku) <> '' AND lower(action) IN ('add', 'remove')),
  lastc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_id, sku ORDER BY _seq DESC) AS rn
                           FROM clicks) WHERE rn = 1 AND act = 'add'),
  lr AS (SELECT sale_id, sku, max(_seq) FILTER (WHERE act = 'remove') AS last_remove FROM clicks GROUP BY 1, 2),
  pos AS (SELECT c.sale_id, c.sku, min(c._seq) AS position FROM clicks c JOIN lr USING (sale_id, sku)
          WHERE c.act = 'add' AND (lr.last_remove IS NULL OR c._seq > lr.last_remove) GROUP BY 1, 2)
  SELECT l.sale_id, l.sku, l.quantity, p.position FROM lastc l JOIN pos p USING (sale_id, sku)"""


def sale_lines(headers: str = "sale_headers") -> str:
    """Kept, priced lines of sales in ``headers``, numbered from 0 in cart order."""
    return f"""
  WITH r AS ({RESOLVED_LINES}), cat AS ({PRICE_LIST})
  SELECT r.sale_id,
         CAST(row_number() OVER (PARTITION BY r.sale_id ORDER BY r.position) - 1 AS INTEGER) AS position,
         r.sku, cat.name, CAST(r.quantity AS INTEGER) AS quantity, cat.price,
         CAST(cat.price * r.quantity AS DECIMAL(18,2)) AS total
  FROM r JOIN cat ON cat.sku = r.sku
  WHERE cat.price IS NOT NULL AND r.quantity >= 1 AND r.sale_id IN (SELECT sale_id FROM {headers})"""


RECIPE_ELEMENTS = """
  WITH src AS (
    SELECT product_id, ingredients,
           CASE WHEN json_valid(ingredients) AND json_type(ingredients) = 'ARRAY' THEN ingredients END AS arr
    FROM custom_products),
  el AS (SELECT product_id, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS position, arr FROM src
         WHERE arr IS NOT NULL),
  e AS (SELECT product_id, position, json_extract(arr, '$[' || position || ']') AS obj FROM el),
  bad AS (SELECT DISTINCT product_id FROM e WHERE json_type(obj) <> 'OBJECT')
  SELECT product_id, CAST(position AS INTEGER) AS position,
         CASE WHEN regexp_matches(trim(json_extract_string(obj, '$.id')), '^[0-9]+$')
              THEN CAST(trim(json_extract_string(obj, '$.id')) AS BIGINT) END AS item_id,
         json_extract_string(obj, '$.name') AS ingredient_name,
         CASE WHEN regexp_matches(trim(json_extract_string(obj, '$.price')), '^-?[0-9]+([.][0-9]+)?$')
              THEN CAST(trim(json_extract_string(obj, '$.price')) AS DECIMAL(18,2)) END AS frozen_price,
         CASE WHEN regexp_matches(trim(json_extract_string(obj, '$.quantity')), '^-?[0-9]+([.][0-9]+)?$')
              THEN CAST(trim(json_extract_string(obj, '$.quantity')) AS DECIMAL(18,3)) END AS servings_used
  FROM e WHERE product_id NOT IN (SELECT product_id FROM bad)"""
