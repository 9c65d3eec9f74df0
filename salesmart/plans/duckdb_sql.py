"""The jobs' results restated as DuckDB SQL over the same input tables.

Each constant states, independently of the Spark plans, what one job returns; the
test suite runs both and compares.  Input tables are DuckDB views named after the
tables (``pet_sales_raw`` and so on).  Latest rows use window ranking here where
the Spark jobs use a map-side combined ``max`` over structs, and ids use
``row_number`` where the jobs number range partitions.
"""

from __future__ import annotations

from salesmart.schema import DIMENSIONS, LOOKUP_COLUMNS, RAW_COLUMNS, DimensionSpec

LATEST = "ORDER BY sale_date DESC NULLS LAST, loaded_at DESC, source_file DESC, source_line DESC"

STAGING_CTE = """staging AS (
  SELECT * FROM pet_sales_raw
  QUALIFY row_number() OVER (PARTITION BY source_file, source_line ORDER BY loaded_at) = 1
)"""

STAR_CTES = STAGING_CTE + f""",
star_customers AS (
  SELECT sale_customer_id AS customer_id, customer_first_name AS first_name,
         customer_last_name AS last_name, customer_age AS age, customer_email AS email,
         customer_country AS country, customer_postal_code AS postal_code,
         customer_pet_type AS pet_type, customer_pet_breed AS pet_breed, pet_category
  FROM staging WHERE sale_customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sale_customer_id {LATEST}) = 1
),
star_sellers AS (
  SELECT sale_seller_id AS seller_id, seller_first_name AS first_name,
         seller_last_name AS last_name, seller_email AS email, seller_country AS country,
         seller_postal_code AS postal_code
  FROM staging WHERE sale_seller_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sale_seller_id {LATEST}) = 1
),
star_products AS (
  SELECT sale_product_id AS product_id, product_name AS name, product_category AS category,
         product_price AS price, product_quantity AS quantity, product_weight AS weight,
         product_color AS color, product_size AS size, product_brand AS brand,
         product_material AS material, product_description AS description,
         product_rating AS rating, product_reviews AS reviews,
         product_release_date AS release_date, product_expiry_date AS expiry_date
  FROM staging WHERE sale_product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sale_product_id {LATEST}) = 1
),
latest_stores AS (
  SELECT store_name, store_location AS location, store_city AS city, store_state AS state,
         store_country AS country, store_phone AS phone, store_email AS email
  FROM staging WHERE store_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store_name {LATEST}) = 1
),
star_stores AS (
  SELECT CAST(row_number() OVER (ORDER BY store_name) AS BIGINT) AS store_id, * FROM latest_stores
),
latest_suppliers AS (
  SELECT supplier_name, supplier_contact AS contact, supplier_email AS email,
         supplier_phone AS phone, supplier_address AS address, supplier_city AS city,
         supplier_country AS country
  FROM staging WHERE supplier_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY supplier_name {LATEST}) = 1
),
star_suppliers AS (
  SELECT CAST(row_number() OVER (ORDER BY supplier_name) AS BIGINT) AS supplier_id, *
  FROM latest_suppliers
),
star_dates AS (
  SELECT CAST(row_number() OVER (ORDER BY full_date) AS BIGINT) AS date_id, full_date,
         CAST(day(full_date) AS INT) AS day, CAST(month(full_date) AS INT) AS month,
         CAST(year(full_date) AS INT) AS year
  FROM (SELECT DISTINCT sale_date AS full_date FROM staging WHERE sale_date IS NOT NULL)
),
facts AS (
  SELECT s.*, st.store_id AS sale_store_id, su.supplier_id AS sale_supplier_id,
         d.date_id AS sale_date_id
  FROM staging s
  JOIN star_stores st ON st.store_name = s.store_name
  JOIN star_suppliers su ON su.supplier_name = s.supplier_name
  JOIN star_dates d ON d.full_date = s.sale_date
  WHERE s.sale_customer_id IS NOT NULL AND s.sale_seller_id IS NOT NULL
    AND s.sale_product_id IS NOT NULL
),
star_sales AS (
  SELECT CAST(row_number() OVER (ORDER BY loaded_at, source_file, source_line) AS BIGINT) AS sale_id,
         sale_date_id, sale_customer_id, sale_store_id, sale_supplier_id, sale_seller_id,
         sale_product_id, sale_quantity, sale_total_price
  FROM facts
)"""


def with_star(select: str) -> str:
    return f"WITH {STAR_CTES}\n{select}"


def with_staging(select: str) -> str:
    return f"WITH {STAGING_CTE}\n{select}"


TOTALS = """count(*) AS sales_count, CAST(COALESCE(sum(sale_quantity), 0) AS BIGINT) AS units,
       COALESCE(sum(CAST(sale_total_price AS DOUBLE)), 0) AS revenue"""

STAGING_DEDUP_SQL = with_staging("SELECT * FROM staging")

STAGING_FILE_COUNTS_SQL = """
SELECT source_file, count(*) AS rows, count(DISTINCT source_line) AS lines,
       count(*) - count(DISTINCT source_line) AS repeats,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM pet_sales_raw GROUP BY source_file
"""

STAR_CUSTOMERS_SQL = with_star("SELECT * FROM star_customers")
STAR_SELLERS_SQL = with_star("SELECT * FROM star_sellers")
STAR_PRODUCTS_SQL = with_star("SELECT * FROM star_products")
STAR_STORES_SQL = with_star("SELECT * FROM star_stores")
STAR_SUPPLIERS_SQL = with_star("SELECT * FROM star_suppliers")
STAR_DATES_SQL = with_star("SELECT * FROM star_dates")
STAR_SALES_SQL = with_star("SELECT * FROM star_sales")

STAR_REJECTED_SALES_SQL = with_staging("""
SELECT source_file, source_line,
       CASE WHEN sale_date IS NULL THEN 'sale_date'
            WHEN sale_customer_id IS NULL THEN 'sale_customer_id'
            WHEN sale_seller_id IS NULL THEN 'sale_seller_id'
            WHEN sale_product_id IS NULL THEN 'sale_product_id'
            WHEN store_name IS NULL THEN 'store_name'
            ELSE 'supplier_name' END AS missing,
       sale_quantity, sale_total_price
FROM staging
WHERE sale_date IS NULL OR sale_customer_id IS NULL OR sale_seller_id IS NULL
   OR sale_product_id IS NULL OR store_name IS NULL OR supplier_name IS NULL
""")

SALE_PRICE_DIFFERENCE = "abs(CAST(sale_total_price AS DOUBLE) - sale_quantity * CAST(product_price AS DOUBLE))"

CHECK_SALE_PRICE_CONSISTENCY_SQL = with_staging(f"""
SELECT source_file, count(*) AS rows,
       count_if(sale_quantity IS NOT NULL AND product_price IS NOT NULL AND sale_total_price IS NOT NULL) AS checked,
       count_if({SALE_PRICE_DIFFERENCE} > 0.005) AS mismatched,
       max({SALE_PRICE_DIFFERENCE}) AS max_difference
FROM staging GROUP BY source_file
""")

REPORT_TOP_PRODUCTS_SQL = with_star(f"""
SELECT CAST(row_number() OVER (ORDER BY units DESC, product_id) AS INT) AS rank,
       product_id, p.name AS product_name, units, revenue
FROM (SELECT sale_product_id AS product_id, {TOTALS} FROM star_sales GROUP BY 1) t
JOIN star_products p USING (product_id)
ORDER BY units DESC, product_id LIMIT 10
""")

REPORT_CATEGORY_REVENUE_SQL = with_star(f"""
SELECT p.category AS product_category, {TOTALS}
FROM star_sales f JOIN star_products p ON p.product_id = f.sale_product_id
GROUP BY p.category
""")

REPORT_PET_TYPE_REVENUE_SQL = with_star(f"""
SELECT c.pet_type AS customer_pet_type, c.pet_category, {TOTALS}
FROM star_sales f JOIN star_customers c ON c.customer_id = f.sale_customer_id
GROUP BY c.pet_type, c.pet_category
""")

REPORT_CUSTOMER_COHORTS_SQL = f"WITH {STAR_CTES}" + """,
active AS (
  SELECT DISTINCT f.sale_customer_id AS c, CAST(date_trunc('month', d.full_date) AS DATE) AS m
  FROM star_sales f JOIN star_dates d ON d.date_id = f.sale_date_id
),
firsts AS (SELECT c, min(m) AS cohort FROM active GROUP BY c),
per AS (
  SELECT firsts.cohort AS cohort_month, CAST(date_diff('month', firsts.cohort, active.m) AS INTEGER) AS months_since,
         count(*) AS customers
  FROM active JOIN firsts USING (c) GROUP BY 1, 2
)
SELECT p.cohort_month, p.months_since, p.customers, s.customers AS cohort_customers,
       CAST(p.customers AS DOUBLE) / s.customers AS share
FROM per p JOIN per s ON s.cohort_month = p.cohort_month AND s.months_since = 0
"""

REPORT_PRODUCT_RATINGS_SQL = with_star("""
SELECT product_id, CAST(rating AS DOUBLE) AS avg_rating, CAST(reviews AS BIGINT) AS reviews
FROM star_products
""")

REPORT_PRODUCT_RATINGS_BY_NAME_SQL = with_star("""
SELECT name AS product_name, count(*) AS products, avg(CAST(rating AS DOUBLE)) AS avg_rating,
       CAST(COALESCE(sum(reviews), 0) AS BIGINT) AS reviews
FROM star_products GROUP BY name
""")

REPORT_TOP_CUSTOMERS_SQL = with_star("""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_id) AS INT) AS rank,
       customer_id, c.first_name, c.last_name, revenue
FROM (SELECT sale_customer_id AS customer_id, sum(CAST(sale_total_price AS DOUBLE)) AS revenue
      FROM star_sales GROUP BY 1) t
JOIN star_customers c USING (customer_id)
ORDER BY revenue DESC NULLS LAST, customer_id LIMIT 10
""")

REPORT_CUSTOMERS_BY_COUNTRY_SQL = with_star("""
SELECT country AS customer_country, count(*) AS customers,
       count(*) / (SELECT count(*) FROM star_customers) AS share
FROM star_customers GROUP BY country
""")

REPORT_CUSTOMER_AVG_CHECK_SQL = with_star("""
SELECT sale_customer_id AS customer_id, count(*) AS sales_count,
       sum(CAST(sale_total_price AS DOUBLE)) AS revenue,
       sum(CAST(sale_total_price AS DOUBLE)) / count(*) AS avg_check
FROM star_sales GROUP BY 1
""")

REPORT_CUSTOMER_LIFETIME_SQL = with_star("""
SELECT sale_customer_id AS customer_id, min(full_date) AS first_purchase, max(full_date) AS last_purchase,
       count(DISTINCT date_trunc('month', full_date)) AS active_months, count(*) AS sales_count,
       COALESCE(sum(CAST(sale_total_price AS DOUBLE)), 0) AS revenue,
       count(*) / count(DISTINCT date_trunc('month', full_date)) AS purchase_frequency,
       COALESCE(sum(CAST(sale_total_price AS DOUBLE)), 0) / count(DISTINCT date_trunc('month', full_date))
           AS revenue_per_active_month
FROM star_sales JOIN star_dates ON sale_date_id = date_id
GROUP BY sale_customer_id""")

MONTHLY_CTE = f""",
monthly AS (
  SELECT CAST(d.year AS INT) AS year, CAST(d.month AS INT) AS month, {TOTALS}
  FROM star_sales f JOIN star_dates d ON d.date_id = f.sale_date_id
  GROUP BY 1, 2
)"""

REPORT_SALES_TRENDS_SQL = with_star(f"""
SELECT 'month' AS level, CAST(d.year AS INT) AS year, CAST(d.month AS INT) AS month, {TOTALS}
FROM star_sales f JOIN star_dates d ON d.date_id = f.sale_date_id GROUP BY 2, 3
UNION ALL
SELECT 'year' AS level, CAST(d.year AS INT) AS year, CAST(NULL AS INT) AS month, {TOTALS}
FROM star_sales f JOIN star_dates d ON d.date_id = f.sale_date_id GROUP BY 2
""")

PERIOD_CTE = MONTHLY_CTE + """,
periods AS (
  SELECT m.*, pm.revenue AS prev_month_revenue, py.revenue AS prev_year_revenue
  FROM monthly m
  LEFT JOIN monthly pm ON pm.year * 12 + pm.month = m.year * 12 + m.month - 1
  LEFT JOIN monthly py ON py.year = m.year - 1 AND py.month = m.month
)"""

REPORT_PERIOD_COMPARISON_SQL = f"WITH {STAR_CTES}{PERIOD_CTE}\n" + """
SELECT year, month, revenue, prev_month_revenue, prev_year_revenue,
       (revenue - prev_month_revenue) / NULLIF(prev_month_revenue, 0) AS mom_change,
       (revenue - prev_year_revenue) / NULLIF(prev_year_revenue, 0) AS yoy_change
FROM periods
"""

REPORT_MONTHLY_ORDER_SIZE_SQL = f"WITH {STAR_CTES}{MONTHLY_CTE}\n" + """
SELECT year, month, sales_count, revenue / sales_count AS avg_order_value,
       units / sales_count AS avg_order_units
FROM monthly
"""

REPORT_TOP_STORES_SQL = with_star("""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, store_id) AS INT) AS rank,
       store_id, s.store_name, revenue
FROM (SELECT sale_store_id AS store_id, sum(CAST(sale_total_price AS DOUBLE)) AS revenue
      FROM star_sales GROUP BY 1) t
JOIN star_stores s USING (store_id)
ORDER BY revenue DESC NULLS LAST, store_id LIMIT 5
""")

REPORT_SALES_BY_LOCATION_SQL = with_star(f"""
SELECT 'city' AS level, s.country AS store_country, s.city AS store_city, {TOTALS}
FROM star_sales f JOIN star_stores s ON s.store_id = f.sale_store_id GROUP BY 2, 3
UNION ALL
SELECT 'country' AS level, s.country AS store_country, NULL AS store_city, {TOTALS}
FROM star_sales f JOIN star_stores s ON s.store_id = f.sale_store_id GROUP BY 2
""")

REPORT_STORE_AVG_CHECK_SQL = with_star("""
SELECT f.sale_store_id AS store_id, s.store_name, count(*) AS sales_count,
       sum(CAST(sale_total_price AS DOUBLE)) AS revenue,
       sum(CAST(sale_total_price AS DOUBLE)) / count(*) AS avg_check
FROM star_sales f JOIN star_stores s ON s.store_id = f.sale_store_id
GROUP BY 1, 2
""")

REPORT_STORE_CATEGORY_MIX_SQL = with_star(f"""
SELECT store_id, store_name, category AS product_category, {TOTALS},
       COALESCE(sum(CAST(sale_total_price AS DOUBLE)), 0)
           / NULLIF(sum(sum(CAST(sale_total_price AS DOUBLE))) OVER (PARTITION BY store_id), 0) AS revenue_share
FROM star_sales JOIN star_products ON sale_product_id = product_id JOIN star_stores ON sale_store_id = store_id
GROUP BY store_id, store_name, category""")

REPORT_TOP_SUPPLIERS_SQL = with_star("""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, supplier_id) AS INT) AS rank,
       supplier_id, s.supplier_name, revenue
FROM (SELECT sale_supplier_id AS supplier_id, sum(CAST(sale_total_price AS DOUBLE)) AS revenue
      FROM star_sales GROUP BY 1) t
JOIN star_suppliers s USING (supplier_id)
ORDER BY revenue DESC NULLS LAST, supplier_id LIMIT 5
""")

REPORT_SUPPLIER_AVG_PRICE_SQL = with_star("""
SELECT g.supplier_id, s.supplier_name, count(*) AS products, avg(CAST(p.price AS DOUBLE)) AS avg_price
FROM (SELECT DISTINCT sale_supplier_id AS supplier_id, sale_product_id AS product_id FROM star_sales) g
JOIN star_products p USING (product_id)
JOIN star_suppliers s ON s.supplier_id = g.supplier_id
GROUP BY 1, 2
""")

REPORT_SALES_BY_SUPPLIER_COUNTRY_SQL = with_star(f"""
SELECT s.country AS supplier_country, {TOTALS},
       COALESCE(sum(CAST(sale_total_price AS DOUBLE)), 0)
         / (SELECT sum(CAST(sale_total_price AS DOUBLE)) FROM star_sales) AS revenue_share
FROM star_sales f JOIN star_suppliers s ON s.supplier_id = f.sale_supplier_id
GROUP BY 1
""")

REPORT_RATING_EXTREMES_SQL = with_star("""
SELECT * FROM (
  SELECT 'highest' AS side, CAST(row_number() OVER (ORDER BY rating DESC, product_id) AS INT) AS rank,
         product_id, rating AS product_rating
  FROM star_products WHERE rating IS NOT NULL
) WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT 'lowest' AS side, CAST(row_number() OVER (ORDER BY rating ASC, product_id) AS INT) AS rank,
         product_id, rating AS product_rating
  FROM star_products WHERE rating IS NOT NULL
) WHERE rank <= 10
""")

RATING_POINTS_CTE = """,
points AS (
  SELECT p.product_id, CAST(p.rating AS DOUBLE) AS x,
         CAST(COALESCE((SELECT sum(f.sale_quantity) FROM star_sales f
                        WHERE f.sale_product_id = p.product_id), 0) AS DOUBLE) AS y
  FROM star_products p WHERE p.rating IS NOT NULL
)"""

REPORT_RATING_SALES_CORRELATION_SQL = f"WITH {STAR_CTES}{RATING_POINTS_CTE}\n" + """
SELECT count(*) AS products,
       covar_samp(x, y) / NULLIF(stddev_samp(x) * stddev_samp(y), 0) AS correlation
FROM points
"""

REPORT_MOST_REVIEWED_SQL = with_star("""
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, product_id) AS INT) AS rank,
       product_id, name AS product_name, reviews AS product_reviews
FROM star_products WHERE reviews IS NOT NULL
ORDER BY reviews DESC, product_id LIMIT 10
""")

LATEST_TIE_CUSTOMERS_SQL = with_staging("""
, ranked AS (
  SELECT *, max(sale_date) OVER (PARTITION BY sale_customer_id) AS last_day
  FROM staging WHERE sale_customer_id IS NOT NULL
), variants AS (
  SELECT sale_customer_id, count(*) AS n FROM (
    SELECT DISTINCT sale_customer_id, customer_first_name, customer_last_name, customer_age,
           customer_email, customer_country, customer_postal_code, customer_pet_type,
           customer_pet_breed, pet_category
    FROM ranked WHERE sale_date IS NOT DISTINCT FROM last_day
  ) GROUP BY 1
)
SELECT count(*) AS customers, count(*) FILTER (WHERE n > 1) AS tie_dependent FROM variants
""")

SNOW_LITERAL_ENTITY_COUNTS_SQL = with_staging("""
SELECT 'customers' AS entity, count(*) AS literal_rows FROM staging
 WHERE customer_country IS NOT NULL AND customer_postal_code IS NOT NULL
   AND customer_pet_type IS NOT NULL AND customer_pet_breed IS NOT NULL AND pet_category IS NOT NULL
UNION ALL
SELECT 'sellers', count(*) FROM staging
 WHERE seller_country IS NOT NULL AND seller_postal_code IS NOT NULL
UNION ALL
SELECT 'stores', count(*) FROM staging
 WHERE store_city IS NOT NULL AND store_state IS NOT NULL AND store_country IS NOT NULL
UNION ALL
SELECT 'suppliers', count(*) FROM staging
 WHERE supplier_city IS NOT NULL AND supplier_country IS NOT NULL
UNION ALL
SELECT 'products', count(*) FROM staging
 WHERE product_name IS NOT NULL AND product_category IS NOT NULL AND product_color IS NOT NULL
   AND product_size IS NOT NULL AND product_brand IS NOT NULL AND product_material IS NOT NULL
   AND product_release_date IS NOT NULL AND product_expiry_date IS NOT NULL
""")


CUSTOMER_COLUMNS = (
    "first_name", "last_name", "age", "email", "country", "postal_code", "pet_type",
    "pet_breed", "pet_category",
)


def _pick(condition: str, left: str, right: str, columns) -> str:
    return ",\n       ".join(
        f"CASE WHEN {condition} THEN {left}{c} ELSE {right}{c} END AS {c}" for c in columns
    )


def _any_differs(left: str, right: str, columns) -> str:
    return " OR ".join(f"{left}{c} IS DISTINCT FROM {right}{c}" for c in columns)


CUSTOMER_DIM_UPSERT_SQL = with_star(f"""
, incoming AS (
  SELECT c.*, CAST(m.last_date AS TIMESTAMP) AS changed_at
  FROM star_customers c
  JOIN (SELECT sale_customer_id, max(sale_date) AS last_date FROM staging
        WHERE sale_customer_id IS NOT NULL GROUP BY 1) m ON m.sale_customer_id = c.customer_id
),
merged AS (
  SELECT COALESCE(s.customer_id, i.customer_id) AS customer_id,
         {", ".join(f"s.{c} AS s_{c}, i.{c} AS i_{c}" for c in CUSTOMER_COLUMNS)},
         s.updated_at AS s_updated_at, i.changed_at AS i_changed_at,
         CASE WHEN i.customer_id IS NULL THEN 'kept'
              WHEN s.customer_id IS NULL THEN 'insert'
              WHEN i.changed_at IS NULL OR s.updated_at > i.changed_at THEN 'kept'
              WHEN {_any_differs("s.", "i.", CUSTOMER_COLUMNS)} THEN 'update'
              ELSE 'same' END AS change
  FROM customer_dim_prev s FULL OUTER JOIN incoming i ON s.customer_id = i.customer_id
)
SELECT customer_id,
       {_pick("change IN ('insert', 'update')", "i_", "s_", CUSTOMER_COLUMNS)},
       CASE WHEN change IN ('insert', 'update') THEN i_changed_at ELSE s_updated_at END AS updated_at,
       change
FROM merged
""")

STORE_COLUMNS = ("location", "city", "state", "country", "phone", "email")

STORE_DIM_APPEND_KEYS_SQL = with_star(f"""
SELECT p.store_id, p.store_name,
       {_pick("l.store_name IS NOT NULL", "l.", "p.", STORE_COLUMNS)},
       false AS is_new
FROM store_dim_prev p LEFT JOIN latest_stores l ON l.store_name = p.store_name
UNION ALL
SELECT CAST((SELECT COALESCE(max(store_id), 0) FROM store_dim_prev)
            + row_number() OVER (ORDER BY l.store_name) AS BIGINT),
       l.store_name, {", ".join(f"l.{c}" for c in STORE_COLUMNS)}, true
FROM latest_stores l
WHERE l.store_name NOT IN (SELECT store_name FROM store_dim_prev)
""")

CUSTOMER_SCD2_HISTORY_SQL = with_staging(f"""
, dated AS (
  SELECT sale_customer_id AS customer_id, customer_first_name AS first_name,
         customer_last_name AS last_name, customer_age AS age, customer_email AS email,
         customer_country AS country, customer_postal_code AS postal_code,
         customer_pet_type AS pet_type, customer_pet_breed AS pet_breed, pet_category,
         sale_date, loaded_at, source_file, source_line
  FROM staging WHERE sale_customer_id IS NOT NULL AND sale_date IS NOT NULL
),
ordered AS (
  SELECT *, row_number() OVER w AS rn,
         {", ".join(f"lag({c}) OVER w AS p_{c}" for c in CUSTOMER_COLUMNS)}
  FROM dated
  WINDOW w AS (PARTITION BY customer_id ORDER BY sale_date, loaded_at, source_file, source_line)
),
starts AS (
  SELECT customer_id, rn, {", ".join(CUSTOMER_COLUMNS)}, sale_date AS valid_from
  FROM ordered WHERE rn = 1 OR {_any_differs("", "p_", CUSTOMER_COLUMNS)}
),
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY rn) AS INT) AS version
  FROM starts
)
SELECT customer_id, version, {", ".join(CUSTOMER_COLUMNS)}, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) IS NULL AS is_current
FROM numbered
""")

INCREMENT_CUTOFF = "TIMESTAMP '2024-07-01 00:00:00'"
FACT_KEYS_PRESENT = """sale_date IS NOT NULL AND sale_customer_id IS NOT NULL
    AND sale_seller_id IS NOT NULL AND sale_product_id IS NOT NULL
    AND store_name IS NOT NULL AND supplier_name IS NOT NULL"""


def _continued_ids(name: str, column: str, id_col: str) -> str:
    return f"""old_{name} AS (
  SELECT {column}, row_number() OVER (ORDER BY {column}) AS {id_col}
  FROM (SELECT DISTINCT {column} FROM old WHERE {column} IS NOT NULL)
),
all_{name} AS (
  SELECT * FROM old_{name}
  UNION ALL
  SELECT {column}, (SELECT count(*) FROM old_{name}) + row_number() OVER (ORDER BY {column})
  FROM (SELECT DISTINCT {column} FROM new WHERE {column} IS NOT NULL
        AND {column} NOT IN (SELECT {column} FROM old_{name}))
)"""


STAR_INCREMENTAL_APPEND_SQL = with_staging(f"""
, old AS (SELECT * FROM staging WHERE loaded_at < {INCREMENT_CUTOFF}),
new AS (SELECT * FROM staging WHERE loaded_at >= {INCREMENT_CUTOFF}),
{_continued_ids("stores", "store_name", "store_id")},
{_continued_ids("suppliers", "supplier_name", "supplier_id")},
{_continued_ids("dates", "sale_date", "date_id")}
SELECT CAST((SELECT count(*) FROM old WHERE {FACT_KEYS_PRESENT})
            + row_number() OVER (ORDER BY n.loaded_at, n.source_file, n.source_line) AS BIGINT)
         AS sale_id,
       CAST(d.date_id AS BIGINT) AS sale_date_id, n.sale_customer_id,
       CAST(st.store_id AS BIGINT) AS sale_store_id, CAST(su.supplier_id AS BIGINT) AS sale_supplier_id,
       n.sale_seller_id, n.sale_product_id, n.sale_quantity, n.sale_total_price
FROM new n
JOIN all_stores st ON st.store_name = n.store_name
JOIN all_suppliers su ON su.supplier_name = n.supplier_name
JOIN all_dates d ON d.sale_date = n.sale_date
WHERE n.sale_customer_id IS NOT NULL AND n.sale_seller_id IS NOT NULL AND n.sale_product_id IS NOT NULL
""")


CUSTOMER_RFM_SEGMENTS_SQL = with_star("""
, per_customer AS (
  SELECT s.sale_customer_id AS customer_id, max(d.full_date) AS last_sale, count(*) AS frequency,
         COALESCE(sum(CAST(s.sale_total_price AS DOUBLE)), 0) AS monetary
  FROM star_sales s JOIN star_dates d ON d.date_id = s.sale_date_id
  GROUP BY 1
),
features AS (
  SELECT customer_id,
         CAST(date_diff('day', last_sale, (SELECT max(last_sale) FROM per_customer)) AS INT)
           AS recency_days,
         frequency, monetary
  FROM per_customer
),
scored AS (
  SELECT *,
    CAST(1 + floor(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_id) - 1)
                   / (SELECT count(*) FROM features)) AS INT) AS r_score,
    CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1)
                   / (SELECT count(*) FROM features)) AS INT) AS f_score,
    CAST(1 + floor(5 * (row_number() OVER (ORDER BY monetary, customer_id) - 1)
                   / (SELECT count(*) FROM features)) AS INT) AS m_score
  FROM features
)
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS segment
FROM scored
""")

IDENTITY_CTES = """links AS (
  SELECT DISTINCT sale_customer_id AS c, customer_email AS e FROM staging
  WHERE sale_customer_id IS NOT NULL AND customer_email IS NOT NULL
),
adjacent AS (SELECT DISTINCT a.c AS a, b.c AS b FROM links a JOIN links b ON a.e = b.e),
reach(a, b) AS (
  SELECT DISTINCT sale_customer_id, sale_customer_id FROM staging WHERE sale_customer_id IS NOT NULL
  UNION
  SELECT r.a, j.b FROM reach r JOIN adjacent j ON j.a = r.b
),
grouped AS (SELECT a AS customer_id, min(b) AS group_id FROM reach GROUP BY a)"""

CUSTOMER_IDENTITY_GROUPS_SQL = f"""WITH RECURSIVE {STAGING_CTE},
{IDENTITY_CTES}
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
"""

STAR_MERGE_CUSTOMERS_SQL = f"""WITH RECURSIVE {STAR_CTES},
{IDENTITY_CTES},
sizes AS (SELECT group_id, count(*) AS merged_ids FROM grouped GROUP BY group_id),
newest AS (
  SELECT g.group_id, s.* FROM staging s JOIN grouped g ON g.customer_id = s.sale_customer_id
  QUALIFY row_number() OVER (PARTITION BY g.group_id {LATEST}) = 1
),
sold AS (
  SELECT g.group_id, {TOTALS} FROM star_sales s JOIN grouped g ON g.customer_id = s.sale_customer_id GROUP BY g.group_id
)
SELECT group_id AS customer_id, merged_ids, customer_first_name AS first_name, customer_last_name AS last_name,
       customer_age AS age, customer_email AS email, customer_country AS country, customer_postal_code AS postal_code,
       customer_pet_type AS pet_type, customer_pet_breed AS pet_breed, pet_category,
       COALESCE(sales_count, 0) AS sales_count, COALESCE(units, 0) AS units, COALESCE(revenue, 0) AS revenue
FROM newest JOIN sizes USING (group_id) LEFT JOIN sold USING (group_id)
"""


# Staging rows more than 30 days late: sale date to load date, in days.
STREAM_LATE_ROWS_SQL = f"""WITH {STAGING_CTE}
SELECT source_file, source_line, sale_date, loaded_at,
       CAST(date_diff('day', sale_date, CAST(loaded_at AS DATE)) AS INTEGER) AS lag_days
FROM staging
WHERE date_diff('day', sale_date, CAST(loaded_at AS DATE)) > 30"""

# Per-day totals of the staging rows that are neither late nor undated.
STREAM_DAILY_REVENUE_SQL = f"""WITH {STAGING_CTE}
SELECT sale_date, count(*) AS sales_count, CAST(sum(sale_quantity) AS BIGINT) AS units,
       sum(CAST(sale_total_price AS DOUBLE)) AS revenue
FROM staging
WHERE sale_date IS NOT NULL AND date_diff('day', sale_date, CAST(loaded_at AS DATE)) <= 30
GROUP BY sale_date"""

REPORT_STOCK_OUTLOOK_SQL = with_star("""
, today AS (SELECT max(sale_date) AS day FROM facts),
speed AS (
  SELECT sale_product_id AS product_id, COALESCE(sum(sale_quantity), 0) / 90.0::DOUBLE AS daily_units
  FROM facts, today WHERE sale_date > day - INTERVAL 90 DAY GROUP BY 1
),
figures AS (
  SELECT p.*, COALESCE(s.daily_units, 0)::DOUBLE AS daily_units, CAST(p.expiry_date - today.day AS INT) AS days_to_expiry
  FROM star_products p CROSS JOIN today LEFT JOIN speed s USING (product_id)
),
outlook AS (
  SELECT *, CASE WHEN quantity IS NULL OR days_to_expiry IS NULL THEN NULL
                 ELSE greatest(quantity - daily_units * greatest(days_to_expiry, 0), 0) END AS unsold
  FROM figures
)
SELECT product_id, name AS product_name, quantity AS stock, daily_units,
       quantity / nullif(daily_units, 0) AS days_of_cover, days_to_expiry,
       unsold AS unsold_at_expiry, unsold * CAST(price AS DOUBLE) AS unsold_value
FROM outlook""")

REPORT_REVENUE_DRIVERS_SQL = with_star("""
, yearly AS (
  SELECT sale_product_id AS id, CAST(year(sale_date) AS INT) AS year, sum(sale_quantity) AS u,
         sum(CAST(sale_total_price AS DOUBLE)) AS r
  FROM facts WHERE sale_quantity > 0 AND sale_total_price IS NOT NULL GROUP BY 1, 2
),
years AS (SELECT DISTINCT year FROM yearly WHERE year - 1 IN (SELECT year FROM yearly)),
pairs AS (
  SELECT y.year, p.category, b.u AS u0, b.r AS r0, a.u AS u1, a.r AS r1
  FROM years y CROSS JOIN star_products p
  LEFT JOIN yearly b ON b.id = p.product_id AND b.year = y.year - 1
  LEFT JOIN yearly a ON a.id = p.product_id AND a.year = y.year
  WHERE a.id IS NOT NULL OR b.id IS NOT NULL
)
SELECT year, category AS product_category,
       COALESCE(sum(r0), 0) AS revenue_before, COALESCE(sum(r1), 0) AS revenue_after,
       COALESCE(sum((u1 - u0) * (r0 / u0)), 0) AS volume_effect,
       COALESCE(sum((r1 / u1 - r0 / u0) * u1), 0) AS price_effect,
       COALESCE(sum(r1) FILTER (u0 IS NULL), 0) AS new_products,
       COALESCE(-sum(r0) FILTER (u1 IS NULL), 0) AS dropped_products
FROM pairs GROUP BY year, category""")

REPORT_SEASONALITY_SQL = with_star("""
, months AS (SELECT month(sale_date) AS month, count(DISTINCT year(sale_date)) AS years FROM facts GROUP BY 1),
sold AS (
  SELECT p.category, month(f.sale_date) AS month, sum(CAST(f.sale_total_price AS DOUBLE)) AS revenue
  FROM facts f JOIN star_products p ON p.product_id = f.sale_product_id GROUP BY 1, 2
),
averages AS (
  SELECT c.category, m.month, m.years, COALESCE(s.revenue, 0) / m.years AS avg_revenue
  FROM (SELECT DISTINCT category FROM sold) c CROSS JOIN months m
  LEFT JOIN sold s ON s.category IS NOT DISTINCT FROM c.category AND s.month = m.month
)
SELECT category AS product_category, CAST(month AS INT) AS month, years, avg_revenue,
       avg_revenue / nullif(avg(avg_revenue) OVER (PARTITION BY category), 0) AS seasonal_index
FROM averages""")

SNOW_SHARED_COUNTRIES_SQL = with_staging("""
, spelled AS (
  SELECT spelling, count(*) AS uses, trim(spelling, ' ') AS form FROM (
    SELECT customer_country AS spelling FROM staging UNION ALL SELECT seller_country FROM staging
    UNION ALL SELECT store_country FROM staging UNION ALL SELECT supplier_country FROM staging
  ) WHERE trim(spelling, ' ') <> '' GROUP BY 1
),
names AS (
  SELECT lower(form) AS folded, form AS country FROM spelled GROUP BY lower(form), form
  QUALIFY row_number() OVER (PARTITION BY lower(form) ORDER BY sum(uses) DESC, form) = 1
),
numbered AS (SELECT *, row_number() OVER (ORDER BY country) AS country_id FROM names)
SELECT spelling, country_id, country, uses FROM spelled JOIN numbered ON folded = lower(form)""")

CUSTOMER_DATA_RETENTION_SQL = with_star("""
, bought AS (SELECT sale_customer_id AS customer_id, max(sale_date) AS last_sale FROM staging WHERE sale_customer_id IS NOT NULL GROUP BY 1),
marked AS (
  SELECT c.*, b.last_sale, COALESCE((SELECT max(last_sale) FROM bought) - b.last_sale > 365, false) AS anonymized
  FROM star_customers c JOIN bought b USING (customer_id)
)
SELECT customer_id, CASE WHEN NOT anonymized THEN first_name END AS first_name,
       CASE WHEN NOT anonymized THEN last_name END AS last_name, age,
       CASE WHEN NOT anonymized THEN email END AS email, country,
       CASE WHEN NOT anonymized THEN postal_code END AS postal_code,
       pet_type, pet_breed, pet_category, last_sale, anonymized
FROM marked""")


# Every job with a DuckDB statement of its result, by job name.
REPORT_LATE_REVENUE_SQL = with_star(
    """, loaded AS (
  SELECT CAST(year(sale_date) AS INT) AS year, CAST(month(sale_date) AS INT) AS month,
         CAST(datediff('month', sale_date, CAST(loaded_at AS DATE)) AS INT) AS months_late,
         count(*) AS sales_count, COALESCE(sum(CAST(sale_total_price AS DOUBLE)), 0) AS revenue
  FROM facts GROUP BY ALL
)
SELECT l.*, s.so_far AS revenue_so_far, s.so_far / nullif(s.whole, 0) AS completeness
FROM loaded l, LATERAL (
  SELECT sum(revenue) AS whole, sum(revenue) FILTER (WHERE m.months_late <= l.months_late) AS so_far
  FROM loaded m WHERE m.year = l.year AND m.month = l.month
) s"""
)


def row_versions_sql(name: str, spec: DimensionSpec) -> str:
    """The version of one entity that each staging row belongs to; running counts start none."""
    columns = ", ".join(source for _, source in spec.attributes if source not in ("product_quantity", "product_reviews"))
    order = f"PARTITION BY {spec.key} ORDER BY sale_date, loaded_at, source_file, source_line"
    return f"""{name}_rows AS (
  SELECT source_file, source_line, CAST(sum(starts) OVER ({order}) AS INT) AS {name}_version
  FROM (
    SELECT *, CAST(row_number() OVER ({order}) = 1
                   OR row({columns}) IS DISTINCT FROM lag(row({columns})) OVER ({order}) AS INT) AS starts
    FROM staging WHERE {spec.key} IS NOT NULL AND sale_date IS NOT NULL
  )
)"""


STAR_HISTORY_BUILD_SQL = with_star(
    ", "
    + ",\n".join(row_versions_sql(spec.name.removeprefix("star_").removesuffix("s"), spec) for spec in DIMENSIONS)
    + """
SELECT CAST(row_number() OVER (ORDER BY loaded_at, source_file, source_line) AS BIGINT) AS sale_id, sale_date_id,
       sale_customer_id, customer_version, sale_store_id, store_version, sale_supplier_id, supplier_version,
       sale_seller_id, seller_version, sale_product_id, product_version, sale_quantity, sale_total_price
FROM facts
JOIN customer_rows USING (source_file, source_line) JOIN store_rows USING (source_file, source_line)
JOIN supplier_rows USING (source_file, source_line) JOIN seller_rows USING (source_file, source_line)
JOIN product_rows USING (source_file, source_line)"""
)

SNOW_LOOKUPS_SQL = with_staging(
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS lookup_name, {c} AS value, CAST(row_number() OVER (ORDER BY {c}) AS BIGINT) AS value_id "
        f"FROM (SELECT DISTINCT {c} FROM staging WHERE {c} IS NOT NULL)"
        for c in LOOKUP_COLUMNS
    )
)

STAGING_PROFILE_SQL = with_staging(
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(*) - count({c}) AS nulls, "
        f"count(DISTINCT {c}) AS distinct_values FROM staging"
        for c in RAW_COLUMNS
    )
)

DUCKDB_SQL: dict[str, str] = {
    "staging_dedup": STAGING_DEDUP_SQL,
    "staging_file_counts": STAGING_FILE_COUNTS_SQL,
    "star_customers": STAR_CUSTOMERS_SQL,
    "star_sellers": STAR_SELLERS_SQL,
    "star_products": STAR_PRODUCTS_SQL,
    "star_stores": STAR_STORES_SQL,
    "star_suppliers": STAR_SUPPLIERS_SQL,
    "star_dates": STAR_DATES_SQL,
    "star_sales": STAR_SALES_SQL,
    "star_rejected_sales": STAR_REJECTED_SALES_SQL,
    "report_top_products": REPORT_TOP_PRODUCTS_SQL,
    "report_category_revenue": REPORT_CATEGORY_REVENUE_SQL,
    "report_pet_type_revenue": REPORT_PET_TYPE_REVENUE_SQL,
    "report_customer_cohorts": REPORT_CUSTOMER_COHORTS_SQL,
    "check_sale_price_consistency": CHECK_SALE_PRICE_CONSISTENCY_SQL,
    "report_product_ratings": REPORT_PRODUCT_RATINGS_SQL,
    "report_product_ratings_by_name": REPORT_PRODUCT_RATINGS_BY_NAME_SQL,
    "report_top_customers": REPORT_TOP_CUSTOMERS_SQL,
    "report_customers_by_country": REPORT_CUSTOMERS_BY_COUNTRY_SQL,
    "report_customer_avg_check": REPORT_CUSTOMER_AVG_CHECK_SQL,
    "report_customer_lifetime": REPORT_CUSTOMER_LIFETIME_SQL,
    "report_sales_trends": REPORT_SALES_TRENDS_SQL,
    "report_period_comparison": REPORT_PERIOD_COMPARISON_SQL,
    "report_monthly_order_size": REPORT_MONTHLY_ORDER_SIZE_SQL,
    "report_top_stores": REPORT_TOP_STORES_SQL,
    "report_sales_by_location": REPORT_SALES_BY_LOCATION_SQL,
    "report_store_avg_check": REPORT_STORE_AVG_CHECK_SQL,
    "report_store_category_mix": REPORT_STORE_CATEGORY_MIX_SQL,
    "report_top_suppliers": REPORT_TOP_SUPPLIERS_SQL,
    "report_supplier_avg_price": REPORT_SUPPLIER_AVG_PRICE_SQL,
    "report_sales_by_supplier_country": REPORT_SALES_BY_SUPPLIER_COUNTRY_SQL,
    "report_rating_extremes": REPORT_RATING_EXTREMES_SQL,
    "report_rating_sales_correlation": REPORT_RATING_SALES_CORRELATION_SQL,
    "report_most_reviewed": REPORT_MOST_REVIEWED_SQL,
    "report_stock_outlook": REPORT_STOCK_OUTLOOK_SQL,
    "report_revenue_drivers": REPORT_REVENUE_DRIVERS_SQL,
    "report_seasonality": REPORT_SEASONALITY_SQL,
    "report_late_revenue": REPORT_LATE_REVENUE_SQL,
    "star_merge_customers": STAR_MERGE_CUSTOMERS_SQL,
    "snow_lookups": SNOW_LOOKUPS_SQL,
    "staging_profile": STAGING_PROFILE_SQL,
    "star_history_build": STAR_HISTORY_BUILD_SQL,
    "snow_shared_countries": SNOW_SHARED_COUNTRIES_SQL,
    "customer_data_retention": CUSTOMER_DATA_RETENTION_SQL,
    "latest_tie_customers": LATEST_TIE_CUSTOMERS_SQL,
    "snow_literal_entity_counts": SNOW_LITERAL_ENTITY_COUNTS_SQL,
    "customer_dim_upsert": CUSTOMER_DIM_UPSERT_SQL,
    "store_dim_append_keys": STORE_DIM_APPEND_KEYS_SQL,
    "customer_scd2_history": CUSTOMER_SCD2_HISTORY_SQL,
    "star_incremental_append": STAR_INCREMENTAL_APPEND_SQL,
    "customer_rfm_segments": CUSTOMER_RFM_SEGMENTS_SQL,
    "customer_identity_groups": CUSTOMER_IDENTITY_GROUPS_SQL,
    "stream_raw_ingest": STAGING_DEDUP_SQL,
    "stream_late_rows": STREAM_LATE_ROWS_SQL,
    "stream_daily_revenue": STREAM_DAILY_REVENUE_SQL,
}
