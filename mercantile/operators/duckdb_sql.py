"""SQL for DuckDB stating what each batch job returns.

The statements read the nine raw tables as views named after them
(``raw_orders``, ``raw_order_items``, ...). They restate each job's
definition independently of the Spark code, so tests can compare the two
engines on the same tables. Double literals are written as ``0.6e0``
because DuckDB reads ``0.6`` as a decimal, which would change the
floating-point results of weighted sums.
"""

from __future__ import annotations

# Time text "YYYY-M-D H:M:S" after trimming spaces; anything else is NULL.
_TIME_REGEX = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$"


def _parse(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches(trim({col}), '{_TIME_REGEX}') "
        f"THEN try_strptime(trim({col}), '%Y-%m-%d %H:%M:%S') END"
    )


def _unparsed(col: str) -> str:
    return f"({col} IS NOT NULL AND ({_parse(col)}) IS NULL)"


def _money(col: str) -> str:
    return f"CAST(CAST({col} AS VARCHAR) AS DECIMAL(18,2))"


_HAVERSINE = (
    "CASE WHEN cl.lat IS NOT NULL AND cl.lng IS NOT NULL AND sl.lat IS NOT NULL AND sl.lng IS NOT NULL "
    "THEN 2 * 6371.0088e0 * asin(sqrt(least(1.0e0, pow(sin(radians(sl.lat - cl.lat) / 2), 2) "
    "+ cos(radians(cl.lat)) * cos(radians(sl.lat)) * pow(sin(radians(sl.lng - cl.lng) / 2), 2)))) END"
)

CORE_CTES = f"""
core_orders AS (
  SELECT order_id, customer_id, order_status,
         CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_ts,
         CAST(order_approved_at AS TIMESTAMP) AS order_approved_ts,
         CAST(order_delivered_carrier_date AS TIMESTAMP) AS delivered_carrier_ts,
         CAST(order_delivered_customer_date AS TIMESTAMP) AS delivered_customer_ts,
         CAST(order_estimated_delivery_date AS TIMESTAMP) AS estimated_delivery_ts
  FROM raw_orders),
core_order_items AS (
  SELECT order_id, CAST(order_item_id AS BIGINT) AS order_item_id, product_id, seller_id,
         {_parse('shipping_limit_date')} AS shipping_limit_ts,
         {_money('price')} AS price, {_money('freight_value')} AS freight_value
  FROM raw_order_items),
core_payments AS (
  SELECT order_id, CAST(payment_sequential AS BIGINT) AS payment_seq, payment_type,
         CAST(payment_installments AS BIGINT) AS payment_installments,
         {_money('payment_value')} AS payment_value
  FROM raw_payments),
core_reviews AS (
  SELECT review_id, order_id, CAST(review_score AS BIGINT) AS review_score,
         {_parse('review_creation_date')} AS review_created_ts,
         {_parse('review_answer_timestamp')} AS review_answered_ts
  FROM raw_reviews),
core_products AS (
  SELECT p.product_id, coalesce(t.product_category_name_english, p.product_category_name) AS category_en,
         {_money('p.product_weight_g')} AS product_weight_g, {_money('p.product_length_cm')} AS product_length_cm,
         {_money('p.product_height_cm')} AS product_height_cm, {_money('p.product_width_cm')} AS product_width_cm
  FROM raw_products p LEFT JOIN raw_category_translation t ON p.product_category_name = t.product_category_name),
core_customers AS (
  SELECT customer_id, customer_unique_id, CAST(customer_zip_code_prefix AS BIGINT) AS zip_prefix,
         customer_city, customer_state
  FROM raw_customers),
core_sellers AS (
  SELECT seller_id, CAST(seller_zip_code_prefix AS BIGINT) AS zip_prefix, seller_city, seller_state
  FROM raw_sellers),
geo_zip_centroids AS (
  SELECT CAST(geolocation_zip_code_prefix AS BIGINT) AS zip_prefix,
         avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM raw_geolocation GROUP BY 1),
reviews_latest AS (
  SELECT order_id, review_score FROM (
    SELECT order_id, review_score, row_number() OVER (
      PARTITION BY order_id
      ORDER BY review_answered_ts DESC NULLS LAST, review_id DESC, review_score DESC NULLS LAST) AS rn
    FROM core_reviews) WHERE rn = 1),
orders_enriched AS (
  SELECT *, CAST(order_purchase_ts AS DATE) AS purchase_date,
         CAST(year(order_purchase_ts) AS BIGINT) AS purchase_year,
         CAST(month(order_purchase_ts) AS BIGINT) AS purchase_month,
         CAST(date_diff('day', CAST(order_purchase_ts AS DATE), CAST(delivered_customer_ts AS DATE)) AS BIGINT) AS leadtime_days,
         CAST(date_diff('day', CAST(estimated_delivery_ts AS DATE), CAST(delivered_customer_ts AS DATE)) AS BIGINT) AS delivery_delay_days
  FROM core_orders),
payments_by_order AS (
  SELECT order_id, sum(payment_value) AS payment_total,
         string_agg(DISTINCT payment_type, ',' ORDER BY payment_type) AS payment_types,
         max(payment_installments) AS max_installments
  FROM core_payments GROUP BY order_id),
sales AS (
  SELECT o.order_id, o.customer_id, o.purchase_date, o.purchase_year, o.purchase_month,
         i.order_item_id, i.product_id, p.category_en, i.seller_id, i.price, i.freight_value,
         i.price + i.freight_value AS gross_item_value,
         pay.payment_total, pay.payment_types, pay.max_installments,
         o.leadtime_days, o.delivery_delay_days, r.review_score
  FROM orders_enriched o JOIN core_order_items i ON o.order_id = i.order_id
  LEFT JOIN core_products p ON p.product_id = i.product_id
  LEFT JOIN payments_by_order pay ON pay.order_id = o.order_id
  LEFT JOIN reviews_latest r ON r.order_id = o.order_id),
customer_locations AS (
  SELECT c.customer_id, c.zip_prefix, g.lat, g.lng
  FROM core_customers c LEFT JOIN geo_zip_centroids g ON g.zip_prefix = c.zip_prefix),
seller_locations AS (
  SELECT s.seller_id, s.zip_prefix, g.lat, g.lng
  FROM core_sellers s LEFT JOIN geo_zip_centroids g ON g.zip_prefix = s.zip_prefix),
sales_with_distance AS (
  SELECT s.*, {_HAVERSINE} AS distance_km
  FROM sales s LEFT JOIN customer_locations cl ON cl.customer_id = s.customer_id
  LEFT JOIN seller_locations sl ON sl.seller_id = s.seller_id)
"""

SELLER_CTES = """
seller_orders AS (
  SELECT i.seller_id, i.order_id, any_value(o.delivery_delay_days) AS delivery_delay_days,
         any_value(r.review_score) AS review_score
  FROM core_order_items i JOIN orders_enriched o ON o.order_id = i.order_id
  LEFT JOIN reviews_latest r ON r.order_id = i.order_id
  GROUP BY i.seller_id, i.order_id),
seller_reliability AS (
  SELECT seller_id, CAST(count(*) AS BIGINT) AS orders_served,
         avg(CASE WHEN delivery_delay_days > 0 THEN 1e0 ELSE 0e0 END) AS late_rate,
         CAST(avg(delivery_delay_days) AS DOUBLE) AS avg_delay_days,
         CAST(avg(review_score) AS DOUBLE) AS seller_overall_review
  FROM seller_orders GROUP BY seller_id),
seller_quality AS (
  SELECT i.seller_id, CAST(count(*) AS BIGINT) AS units_sold,
         CAST(avg(r.review_score) AS DOUBLE) AS prod_avg_review,
         avg(CASE WHEN r.review_score <= 2 THEN 1e0 ELSE 0e0 END) AS bad_review_rate
  FROM core_order_items i LEFT JOIN reviews_latest r ON r.order_id = i.order_id
  GROUP BY i.seller_id),
seller_product_prices AS (
  SELECT seller_id, product_id, CAST(sum(price) AS DOUBLE) / count(price) AS seller_avg_price,
         CAST(count(*) AS BIGINT) AS units_sold_product
  FROM core_order_items GROUP BY seller_id, product_id),
market_median_prices AS (
  SELECT product_id, quantile_disc(CAST(price AS DOUBLE), 0.5) AS market_median_price
  FROM core_order_items GROUP BY product_id),
seller_price_fairness AS (
  SELECT spp.seller_id,
         round(avg(spp.seller_avg_price / nullif(m.market_median_price, 0)), 9) AS avg_price_index
  FROM seller_product_prices spp JOIN market_median_prices m ON m.product_id = spp.product_id
  GROUP BY spp.seller_id),
seller_shipping AS (
  SELECT seller_id, CAST(count(*) AS BIGINT) AS shipments,
         round(avg(CASE WHEN distance_km > 0 THEN CAST(freight_value AS DOUBLE) / distance_km END), 9) AS avg_freight_per_km,
         CAST(avg(review_score) AS DOUBLE) AS ship_avg_review
  FROM sales_with_distance WHERE distance_km IS NOT NULL GROUP BY seller_id)
"""


def _seller_metrics_cte(min_orders: int) -> str:
    return f"""
seller_metrics AS (
  SELECT r.seller_id, r.orders_served, r.late_rate, r.avg_delay_days, r.seller_overall_review,
         q.units_sold, q.prod_avg_review, q.bad_review_rate, f.avg_price_index,
         s.shipments, s.avg_freight_per_km, s.ship_avg_review
  FROM seller_reliability r
  LEFT JOIN seller_quality q ON q.seller_id = r.seller_id
  LEFT JOIN seller_price_fairness f ON f.seller_id = r.seller_id
  LEFT JOIN seller_shipping s ON s.seller_id = r.seller_id
  WHERE r.orders_served >= {min_orders})
"""


def _rank(col: str, neutral: bool) -> str:
    if neutral:
        return (f"CASE WHEN {col} IS NULL THEN 0.5e0 ELSE percent_rank() OVER "
                f"(PARTITION BY {col} IS NULL ORDER BY {col} ASC) END AS p_{col}")
    return f"percent_rank() OVER (ORDER BY {col} ASC NULLS FIRST) AS p_{col}"


def _seller_scores_sql(min_orders: int = 20, neutral: bool = False) -> str:
    kpis = ["late_rate", "seller_overall_review", "bad_review_rate", "prod_avg_review",
            "avg_price_index", "avg_freight_per_km", "ship_avg_review"]
    ranks = ",\n         ".join(_rank(k, neutral) for k in kpis)
    return f"""WITH {CORE_CTES}, {SELLER_CTES}, {_seller_metrics_cte(min_orders)},
ranked AS (SELECT *, {ranks} FROM seller_metrics),
sub AS (
  SELECT seller_id, orders_served, shipments,
         ((1e0 - p_late_rate) * 0.6e0 + p_seller_overall_review * 0.4e0) * 100e0 AS reliability_score,
         ((1e0 - p_bad_review_rate) * 0.6e0 + p_prod_avg_review * 0.4e0) * 100e0 AS product_quality_score,
         (1e0 - p_avg_price_index) * 100e0 AS pricing_fairness_score,
         ((1e0 - p_avg_freight_per_km) * 0.7e0 + p_ship_avg_review * 0.3e0) * 100e0 AS shipping_fairness_score
  FROM ranked),
overall AS (
  SELECT *, reliability_score * 0.35e0 + product_quality_score * 0.3e0 + pricing_fairness_score * 0.2e0
            + shipping_fairness_score * 0.15e0 AS overall_seller_score
  FROM sub)
SELECT seller_id, orders_served, shipments, reliability_score, product_quality_score, pricing_fairness_score,
       shipping_fairness_score, overall_seller_score,
       CASE WHEN overall_seller_score >= 80 THEN 'TOP SELLER' WHEN overall_seller_score >= 40 THEN 'OK / WATCH'
            ELSE 'RISKY' END AS seller_tier
FROM overall ORDER BY overall_seller_score DESC, seller_id"""


PRODUCT_CTES = """
product_sales AS (
  SELECT s.*, CAST(p.product_length_cm AS DOUBLE) * CAST(p.product_width_cm AS DOUBLE)
              * CAST(p.product_height_cm AS DOUBLE) AS vol_cm3
  FROM sales_with_distance s LEFT JOIN core_products p ON p.product_id = s.product_id),
product_customer_orders AS (
  SELECT product_id, customer_id, CAST(count(DISTINCT order_id) AS BIGINT) AS cust_orders_prod
  FROM product_sales GROUP BY product_id, customer_id),
product_kpis AS (
  SELECT ps.product_id, min(ps.category_en) AS category_en, CAST(count(*) AS BIGINT) AS units_sold,
         CAST(count(DISTINCT ps.order_id) AS BIGINT) AS orders,
         CAST(count(DISTINCT ps.customer_id) AS BIGINT) AS customers,
         CAST(count(*) FILTER (WHERE pco.cust_orders_prod >= 2) AS DOUBLE)
           / nullif(count(DISTINCT ps.customer_id), 0) AS repeat_customer_rate,
         quantile_disc(CAST(ps.price AS DOUBLE), 0.5) AS median_price,
         CAST(sum(ps.price) AS DOUBLE) / count(ps.price) AS avg_price,
         stddev_samp(CAST(ps.price AS DOUBLE)) AS price_volatility,
         CAST(avg(ps.review_score) AS DOUBLE) AS avg_review,
         avg(CASE WHEN ps.review_score <= 2 THEN 1e0 ELSE 0e0 END) AS bad_review_rate,
         CAST(avg(ps.delivery_delay_days) AS DOUBLE) AS avg_delay_days,
         avg(CASE WHEN ps.delivery_delay_days > 0 THEN 1e0 ELSE 0e0 END) AS late_rate,
         avg(CASE WHEN ps.distance_km > 0 THEN CAST(ps.freight_value AS DOUBLE) / ps.distance_km END) AS avg_freight_per_km,
         avg(ps.vol_cm3) AS avg_vol_cm3
  FROM product_sales ps LEFT JOIN product_customer_orders pco
    ON pco.product_id = ps.product_id AND pco.customer_id = ps.customer_id
  GROUP BY ps.product_id),
category_median_prices AS (
  SELECT category_en, quantile_disc(median_price, 0.5) AS cat_median_of_medians
  FROM product_kpis GROUP BY category_en),
product_price_position AS (
  SELECT k.*, c.cat_median_of_medians,
         round(k.median_price / nullif(c.cat_median_of_medians, 0), 9) AS price_position
  FROM product_kpis k LEFT JOIN category_median_prices c ON c.category_en = k.category_en)
"""


def _product_scores_sql(min_units: int = 20, neutral: bool = False) -> str:
    kpis = ["units_sold", "bad_review_rate", "avg_review", "avg_delay_days", "late_rate",
            "price_position", "avg_freight_per_km"]
    ranks = ",\n         ".join(_rank(k, neutral) for k in kpis)
    return f"""WITH {CORE_CTES}, {PRODUCT_CTES},
ranked AS (SELECT *, {ranks} FROM product_price_position WHERE units_sold >= {min_units}),
sub AS (
  SELECT *, p_units_sold * 100e0 AS popularity_score,
         ((1e0 - p_bad_review_rate) * 0.6e0 + p_avg_review * 0.4e0) * 100e0 AS satisfaction_score,
         ((1e0 - p_avg_delay_days) * 0.6e0 + (1e0 - p_late_rate) * 0.4e0) * 100e0 AS delivery_score,
         (1e0 - p_price_position) * 100e0 AS price_position_score,
         (1e0 - p_avg_freight_per_km) * 100e0 AS shipping_score
  FROM ranked),
overall AS (
  SELECT *, popularity_score * 0.15e0 + satisfaction_score * 0.35e0 + delivery_score * 0.2e0
            + price_position_score * 0.2e0 + shipping_score * 0.1e0 AS overall_raw
  FROM sub)
SELECT product_id, category_en, units_sold, customers, repeat_customer_rate, median_price, avg_price,
       price_volatility, avg_review, bad_review_rate, avg_delay_days, late_rate, avg_freight_per_km, avg_vol_cm3,
       floor(popularity_score * 100 + 0.5e0) / 100 AS popularity_score,
       floor(satisfaction_score * 100 + 0.5e0) / 100 AS satisfaction_score,
       floor(delivery_score * 100 + 0.5e0) / 100 AS delivery_score,
       floor(price_position_score * 100 + 0.5e0) / 100 AS price_position_score,
       floor(shipping_score * 100 + 0.5e0) / 100 AS shipping_score,
       floor(overall_raw * 100 + 0.5e0) / 100 AS overall_product_score,
       CASE WHEN overall_raw >= 80 THEN 'HERO' WHEN overall_raw >= 60 THEN 'STRONG'
            WHEN overall_raw >= 40 THEN 'NICHE' ELSE 'RISKY' END AS product_tier
FROM overall ORDER BY overall_product_score DESC, product_id"""


def _customer_rfm_cte(key: str = "customer_id", orders: str = "core_orders") -> str:
    return f"""
order_revenue AS (SELECT order_id, sum(price) AS revenue FROM core_order_items GROUP BY order_id),
rfm_orders AS (SELECT o.{key}, o.order_id, CAST(o.order_purchase_ts AS DATE) AS purchase_date, r.revenue
               FROM {orders} o LEFT JOIN order_revenue r ON r.order_id = o.order_id),
customer_rfm AS (
  SELECT {key}, max(purchase_date) AS last_purchase,
         CAST(date_diff('day', max(purchase_date), (SELECT max(purchase_date) FROM rfm_orders)) AS BIGINT) AS recency_days,
         CAST(count(DISTINCT order_id) AS BIGINT) AS freq_orders,
         CAST(sum(revenue) AS DECIMAL(38,2)) AS monetary
  FROM rfm_orders GROUP BY {key})
"""


def _customer_scores_sql(key: str = "customer_id", orders: str = "core_orders", extra: str = "") -> str:
    return f"""WITH {CORE_CTES}, {extra} {_customer_rfm_cte(key, orders)},
ranked AS (SELECT *, {_rank('recency_days', False)}, {_rank('freq_orders', False)}, {_rank('monetary', False)}
           FROM customer_rfm),
v AS (SELECT *, (1e0 - p_recency_days) * 0.4e0 + p_freq_orders * 0.3e0 + p_monetary * 0.3e0 AS value FROM ranked)
SELECT {key}, recency_days, freq_orders, monetary,
       (1e0 - p_recency_days) * 100e0 AS recency_score, p_freq_orders * 100e0 AS frequency_score,
       p_monetary * 100e0 AS monetary_score, value * 100e0 AS customer_value_score,
       CASE WHEN value >= 0.8e0 THEN 'VIP' WHEN value >= 0.6e0 THEN 'Loyal' WHEN value >= 0.4e0 THEN 'Active'
            ELSE 'At Risk' END AS customer_segment
FROM v ORDER BY customer_value_score DESC, {key}"""


def _select(cte_sql: str, body: str) -> str:
    return f"WITH {cte_sql}\n{body}"


def _bands(scores_sql: str, col: str) -> str:
    return f"""SELECT CAST(least(floor({col} / 10) * 10, 90) AS BIGINT) AS band_start, CAST(count(*) AS BIGINT) AS entities
FROM ({scores_sql}) s WHERE {col} IS NOT NULL GROUP BY 1"""


def _distribution(scores_sql: str, col: str) -> str:
    return f"""SELECT {col}, CAST(count(*) AS BIGINT) AS entities, count(*) / sum(count(*)) OVER () AS share
FROM ({scores_sql}) s GROUP BY {col}"""


_FIRST_COLUMNS = {
    "raw_orders": "order_id", "raw_order_items": "order_id", "raw_payments": "order_id",
    "raw_reviews": "review_id", "raw_products": "product_id",
    "raw_category_translation": "product_category_name", "raw_customers": "customer_id",
    "raw_sellers": "seller_id", "raw_geolocation": "geolocation_zip_code_prefix",
}


def _quality_report_sql() -> str:
    parts = []
    for table, first in _FIRST_COLUMNS.items():
        parts.append(f"SELECT '{table}' AS table_name, 'rows' AS check_name, count(*) AS bad_rows FROM {table}")
        parts.append(f"SELECT '{table}', 'repeated_rows', (SELECT count(*) FROM {table}) "
                     f"- (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))")
        parts.append(f"SELECT '{table}', 'null_first_column', count(*) FILTER (WHERE {first} IS NULL) FROM {table}")

    def dangling(table: str, column: str, ref: str, ref_column: str) -> str:
        return (f"(SELECT count(*) FROM {table} t WHERE NOT EXISTS "
                f"(SELECT 1 FROM {ref} r WHERE r.{ref_column} = t.{column}))")

    geo = "(SELECT DISTINCT CAST(geolocation_zip_code_prefix AS BIGINT) AS z FROM raw_geolocation)"
    parts += [
        f"SELECT 'raw_orders', 'unknown_customer', {dangling('raw_orders', 'customer_id', 'raw_customers', 'customer_id')}",
        "SELECT 'raw_orders', 'delivered_before_purchase', count(*) FILTER "
        "(WHERE order_delivered_customer_date < order_purchase_timestamp) FROM raw_orders",
        f"SELECT 'raw_order_items', 'unknown_order', {dangling('raw_order_items', 'order_id', 'raw_orders', 'order_id')}",
        f"SELECT 'raw_order_items', 'unknown_product', {dangling('raw_order_items', 'product_id', 'raw_products', 'product_id')}",
        f"SELECT 'raw_order_items', 'unknown_seller', {dangling('raw_order_items', 'seller_id', 'raw_sellers', 'seller_id')}",
        f"SELECT 'raw_order_items', 'unparsed_time', count(*) FILTER (WHERE {_unparsed('shipping_limit_date')}) "
        "FROM raw_order_items",
        f"SELECT 'raw_reviews', 'unknown_order', {dangling('raw_reviews', 'order_id', 'raw_orders', 'order_id')}",
        "SELECT 'raw_reviews', 'null_score', count(*) FILTER (WHERE review_score IS NULL) FROM raw_reviews",
        f"SELECT 'raw_reviews', 'unparsed_time', count(*) FILTER (WHERE {_unparsed('review_creation_date')} "
        f"OR {_unparsed('review_answer_timestamp')}) FROM raw_reviews",
        "SELECT 'raw_products', 'untranslated_category', count(*) FROM raw_products p "
        "WHERE product_category_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_category_translation t "
        "WHERE t.product_category_name = p.product_category_name)",
        f"SELECT 'raw_customers', 'unlocated_zip', count(*) FROM raw_customers c WHERE NOT EXISTS "
        f"(SELECT 1 FROM {geo} g WHERE g.z = CAST(c.customer_zip_code_prefix AS BIGINT))",
        f"SELECT 'raw_sellers', 'unlocated_zip', count(*) FROM raw_sellers s WHERE NOT EXISTS "
        f"(SELECT 1 FROM {geo} g WHERE g.z = CAST(s.seller_zip_code_prefix AS BIGINT))",
    ]
    body = "\nUNION ALL ".join(parts)
    return f"SELECT table_name, check_name, CAST(bad_rows AS BIGINT) AS bad_rows FROM ({body})"


SELLER_SCORES_SQL = _seller_scores_sql()
PRODUCT_SCORES_SQL = _product_scores_sql()
CUSTOMER_SCORES_SQL = _customer_scores_sql()
_ALL = f"{CORE_CTES}, {SELLER_CTES}, {PRODUCT_CTES}"

DUCKDB_SQL: dict[str, str] = {
    "core_orders": _select(CORE_CTES, "SELECT * FROM core_orders"),
    "core_order_items": _select(CORE_CTES, "SELECT * FROM core_order_items"),
    "core_payments": _select(CORE_CTES, "SELECT * FROM core_payments"),
    "core_reviews": _select(CORE_CTES, "SELECT * FROM core_reviews"),
    "core_products": _select(CORE_CTES, "SELECT * FROM core_products"),
    "core_customers": _select(CORE_CTES, "SELECT * FROM core_customers"),
    "core_sellers": _select(CORE_CTES, "SELECT * FROM core_sellers"),
    "geo_zip_centroids": _select(CORE_CTES, "SELECT zip_prefix, lat, lng FROM geo_zip_centroids"),
    "reviews_latest": _select(CORE_CTES, "SELECT * FROM reviews_latest"),
    "orders_enriched": _select(CORE_CTES, "SELECT * FROM orders_enriched"),
    "payments_by_order": _select(CORE_CTES, "SELECT * FROM payments_by_order"),
    "sales": _select(CORE_CTES, "SELECT * FROM sales"),
    "sales_with_distance": _select(CORE_CTES, "SELECT * FROM sales_with_distance"),
    "customer_locations": _select(CORE_CTES, "SELECT * FROM customer_locations"),
    "seller_locations": _select(CORE_CTES, "SELECT * FROM seller_locations"),
    "seller_orders": _select(f"{CORE_CTES}, {SELLER_CTES}", "SELECT * FROM seller_orders"),
    "seller_reliability": _select(f"{CORE_CTES}, {SELLER_CTES}", "SELECT * FROM seller_reliability"),
    "seller_quality": _select(f"{CORE_CTES}, {SELLER_CTES}", "SELECT * FROM seller_quality"),
    "seller_product_prices": _select(f"{CORE_CTES}, {SELLER_CTES}", "SELECT * FROM seller_product_prices"),
    "market_median_prices": _select(f"{CORE_CTES}, {SELLER_CTES}", "SELECT * FROM market_median_prices"),
    "seller_price_fairness": _select(f"{CORE_CTES}, {SELLER_CTES}", "SELECT * FROM seller_price_fairness"),
    "seller_shipping": _select(f"{CORE_CTES}, {SELLER_CTES}", "SELECT * FROM seller_shipping"),
    "seller_metrics": _select(f"{CORE_CTES}, {SELLER_CTES}, {_seller_metrics_cte(20)}", "SELECT * FROM seller_metrics"),
    "seller_scores": SELLER_SCORES_SQL,
    "seller_scores_no_minimum": _seller_scores_sql(min_orders=1),
    "seller_scores_neutral_nulls": _seller_scores_sql(neutral=True),
    "seller_tier_distribution": _distribution(SELLER_SCORES_SQL, "seller_tier"),
    "seller_score_bands": _bands(SELLER_SCORES_SQL, "overall_seller_score"),
    "seller_tiers_by_state": f"""SELECT upper(trim(cs.seller_state)) AS seller_state, s.seller_tier,
       CAST(count(*) AS BIGINT) AS sellers
FROM ({SELLER_SCORES_SQL}) s LEFT JOIN raw_sellers cs ON cs.seller_id = s.seller_id GROUP BY 1, 2""",
    "product_sales": _select(_ALL, "SELECT * FROM product_sales"),
    "product_customer_orders": _select(_ALL, "SELECT * FROM product_customer_orders"),
    "product_kpis": _select(_ALL, "SELECT * FROM product_kpis"),
    "category_median_prices": _select(_ALL, "SELECT * FROM category_median_prices"),
    "product_price_position": _select(_ALL, "SELECT * FROM product_price_position"),
    "product_scores": PRODUCT_SCORES_SQL,
    "product_scores_no_minimum": _product_scores_sql(min_units=1),
    "product_scores_neutral_nulls": _product_scores_sql(neutral=True),
    "product_tier_distribution": _distribution(PRODUCT_SCORES_SQL, "product_tier"),
    "product_score_bands": _bands(PRODUCT_SCORES_SQL, "overall_product_score"),
    "top_products_per_category": f"""SELECT category_en, rank_in_category, product_id, overall_product_score, product_tier
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY category_en ORDER BY overall_product_score DESC, product_id)
                     AS BIGINT) AS rank_in_category
      FROM ({PRODUCT_SCORES_SQL}) p) WHERE rank_in_category <= 3""",
    "category_scores": f"""SELECT category_en, CAST(count(*) AS BIGINT) AS products,
       quantile_disc(overall_product_score, 0.5) AS median_score,
       avg(CASE WHEN product_tier = 'HERO' THEN 1e0 ELSE 0e0 END) AS hero_share,
       avg(CASE WHEN product_tier = 'RISKY' THEN 1e0 ELSE 0e0 END) AS risky_share
FROM ({PRODUCT_SCORES_SQL}) p GROUP BY category_en""",
    "late_delivery_by_route": _select(f"{CORE_CTES}, {SELLER_CTES}", """SELECT upper(trim(s.seller_state)) AS seller_state,
       upper(trim(c.customer_state)) AS customer_state, CAST(count(*) AS BIGINT) AS deliveries,
       avg(CASE WHEN so.delivery_delay_days > 0 THEN 1e0 ELSE 0e0 END) AS late_rate,
       CAST(avg(so.delivery_delay_days) AS DOUBLE) AS avg_delay_days
FROM seller_orders so JOIN orders_enriched o ON o.order_id = so.order_id
LEFT JOIN core_customers c ON c.customer_id = o.customer_id
LEFT JOIN core_sellers s ON s.seller_id = so.seller_id
WHERE so.delivery_delay_days IS NOT NULL GROUP BY 1, 2"""),
    "late_delivery_causes": _select(f"{CORE_CTES}, {SELLER_CTES}", """SELECT seller_id, count(*) AS orders_served,
       count(*) FILTER (WHERE late) AS late_orders, count(*) FILTER (WHERE late AND overdue) AS late_dispatch,
       count(*) FILTER (WHERE late AND NOT overdue) AS slow_transport, count(*) FILTER (WHERE late AND overdue IS NULL) AS unknown_cause,
       count(*) FILTER (WHERE late AND overdue) / CAST(count(*) AS DOUBLE) AS late_dispatch_rate
FROM (SELECT i.seller_id, i.order_id, bool_or(o.delivery_delay_days > 0) AS late, bool_or(o.delivered_carrier_ts > i.shipping_limit_ts) AS overdue
      FROM core_order_items i JOIN orders_enriched o ON o.order_id = i.order_id GROUP BY ALL) GROUP BY seller_id"""),
    "seller_record_at_purchase": _select(f"{CORE_CTES}, {SELLER_CTES}", """SELECT seller_id, order_id, order_purchase_ts, count(past) AS past_orders,
       count(past) FILTER (WHERE delay > 0) / CAST(nullif(count(past), 0) AS DOUBLE) AS past_late_rate,
       avg(delay) AS past_avg_delay_days, avg(score) AS past_review, delivery_delay_days, review_score
FROM (SELECT s.seller_id, s.order_id, o.order_purchase_ts, s.delivery_delay_days, s.review_score, p.order_id AS past,
             CASE WHEN po.delivered_customer_ts < o.order_purchase_ts THEN po.delivery_delay_days END AS delay, r.review_score AS score
      FROM seller_orders s JOIN orders_enriched o ON o.order_id = s.order_id
      LEFT JOIN (seller_orders p JOIN orders_enriched po ON po.order_id = p.order_id)
             ON p.seller_id IS NOT DISTINCT FROM s.seller_id AND po.order_purchase_ts < o.order_purchase_ts
      LEFT JOIN core_reviews r ON r.order_id = p.order_id AND r.review_answered_ts < o.order_purchase_ts
      QUALIFY row_number() OVER (PARTITION BY s.seller_id, s.order_id, p.order_id
                                 ORDER BY r.review_answered_ts DESC NULLS LAST, r.review_id DESC, r.review_score DESC NULLS LAST) = 1)
GROUP BY ALL"""),
    "customer_rfm": _select(f"{CORE_CTES}, {_customer_rfm_cte()}", "SELECT * FROM customer_rfm"),
    "customer_scores": CUSTOMER_SCORES_SQL,
    "customer_scores_by_person": _customer_scores_sql(
        "customer_unique_id", "person_orders",
        """person_orders AS (SELECT o.*, c.customer_unique_id FROM core_orders o
                             JOIN core_customers c ON c.customer_id = o.customer_id),"""),
    "customer_segment_distribution": _distribution(CUSTOMER_SCORES_SQL, "customer_segment"),
    "customer_score_bands": _bands(CUSTOMER_SCORES_SQL, "customer_value_score"),
    "customer_value_by_state": f"""SELECT upper(trim(c.customer_state)) AS customer_state, CAST(count(*) AS BIGINT) AS customers,
       avg(s.customer_value_score) AS avg_value_score,
       CAST(count(*) FILTER (WHERE s.customer_segment = 'VIP') AS BIGINT) AS vip,
       CAST(count(*) FILTER (WHERE s.customer_segment = 'At Risk') AS BIGINT) AS at_risk
FROM ({CUSTOMER_SCORES_SQL}) s LEFT JOIN raw_customers c ON c.customer_id = s.customer_id GROUP BY 1""",
    "monthly_sales_summary": _select(CORE_CTES, """SELECT purchase_year, purchase_month,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS items,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(sum(price) AS DECIMAL(28,2)) AS revenue, CAST(sum(freight_value) AS DECIMAL(28,2)) AS freight
FROM sales GROUP BY purchase_year, purchase_month"""),
    "category_sales_summary": _select(CORE_CTES, """SELECT category_en, CAST(count(*) AS BIGINT) AS items,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(price) AS DECIMAL(28,2)) AS revenue,
       CAST(avg(review_score) AS DOUBLE) AS avg_review,
       avg(CASE WHEN delivery_delay_days > 0 THEN 1e0 ELSE 0e0 END) AS late_rate
FROM sales GROUP BY category_en"""),
    "state_flows": _select(CORE_CTES, """SELECT upper(trim(c.customer_state)) AS customer_state,
       upper(trim(s.seller_state)) AS seller_state, CAST(count(*) AS BIGINT) AS items,
       avg(w.distance_km) AS avg_distance_km, CAST(avg(w.freight_value) AS DOUBLE) AS avg_freight
FROM sales_with_distance w LEFT JOIN core_customers c ON c.customer_id = w.customer_id
LEFT JOIN core_sellers s ON s.seller_id = w.seller_id GROUP BY 1, 2"""),
    "payment_type_mix": _select(CORE_CTES, """SELECT payment_type, CAST(count(*) AS BIGINT) AS payments,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(payment_value) AS DECIMAL(28,2)) AS total_value,
       CAST(avg(payment_installments) AS DOUBLE) AS avg_installments
FROM core_payments GROUP BY payment_type"""),
    "delivery_performance_by_month": _select(CORE_CTES, """SELECT purchase_year, purchase_month,
       CAST(count(*) AS BIGINT) AS orders, CAST(count(delivered_customer_ts) AS BIGINT) AS delivered,
       CAST(count(*) FILTER (WHERE delivery_delay_days > 0) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE delivery_delay_days > 0) AS DOUBLE) / nullif(count(delivered_customer_ts), 0) AS late_rate,
       CAST(avg(leadtime_days) AS DOUBLE) AS avg_leadtime_days
FROM orders_enriched GROUP BY purchase_year, purchase_month"""),
    "review_by_delay_days": _select(CORE_CTES, """SELECT o.delivery_delay_days, CAST(count(*) AS BIGINT) AS orders,
       CAST(avg(r.review_score) AS DOUBLE) AS avg_review,
       avg(CASE WHEN r.review_score <= 2 THEN 1e0 ELSE 0e0 END) AS bad_review_share
FROM orders_enriched o JOIN reviews_latest r ON r.order_id = o.order_id
WHERE o.delivery_delay_days IS NOT NULL AND r.review_score IS NOT NULL GROUP BY 1"""),
    "item_price_percent_rank": _select(CORE_CTES, """SELECT order_id, order_item_id, seller_id, price,
       percent_rank() OVER (ORDER BY price ASC NULLS FIRST) AS price_pct_rank
FROM core_order_items"""),
    "review_driver_correlations": _select(CORE_CTES, " UNION ALL ".join(
        f"""SELECT '{d}' AS driver, CAST(count(*) FILTER (WHERE review_score IS NOT NULL AND {d} IS NOT NULL) AS BIGINT) AS rows,
       CASE WHEN count(*) FILTER (WHERE review_score IS NOT NULL AND {d} IS NOT NULL) >= 2
                 AND var_pop(CASE WHEN review_score IS NOT NULL THEN CAST({d} AS DOUBLE) END) > 0
                 AND var_pop(CASE WHEN {d} IS NOT NULL THEN CAST(review_score AS DOUBLE) END) > 0
            THEN corr(CAST(review_score AS DOUBLE), CAST({d} AS DOUBLE)) END AS correlation
FROM sales_with_distance"""
        for d in ("distance_km", "freight_value", "price", "delivery_delay_days", "leadtime_days"))),
    "raw_quality_report": _quality_report_sql(),
    "orphan_order_items": _select(CORE_CTES, """SELECT * FROM core_order_items i
WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = i.order_id)"""),
    "untranslated_categories": """SELECT product_category_name, CAST(count(*) AS BIGINT) AS products FROM raw_products p
WHERE product_category_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_category_translation t WHERE t.product_category_name = p.product_category_name)
GROUP BY 1""",
    "unlocated_zip_prefixes": _select(CORE_CTES, """SELECT party, zip_prefix, CAST(count(*) AS BIGINT) AS accounts FROM (
  SELECT 'customer' AS party, zip_prefix FROM core_customers UNION ALL SELECT 'seller', zip_prefix FROM core_sellers) p
WHERE zip_prefix IS NULL OR zip_prefix NOT IN (SELECT zip_prefix FROM geo_zip_centroids WHERE zip_prefix IS NOT NULL)
GROUP BY 1, 2"""),
    "unparseable_time_quarantine": f"""SELECT 'raw_order_items' AS table_name, 'shipping_limit_date' AS column_name, order_id,
       CAST(order_item_id AS VARCHAR) AS record_id, shipping_limit_date AS raw_text
FROM raw_order_items WHERE {_unparsed('shipping_limit_date')}
UNION ALL SELECT 'raw_reviews', 'review_creation_date', order_id, review_id, review_creation_date
FROM raw_reviews WHERE {_unparsed('review_creation_date')}
UNION ALL SELECT 'raw_reviews', 'review_answer_timestamp', order_id, review_id, review_answer_timestamp
FROM raw_reviews WHERE {_unparsed('review_answer_timestamp')}""",
    "review_id_reuse": """SELECT review_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS review_rows
FROM raw_reviews GROUP BY review_id HAVING count(DISTINCT order_id) > 1""",
    "order_payment_reconciliation": _select(CORE_CTES, """SELECT coalesce(i.order_id, p.order_id) AS order_id, i.items_total,
       p.payment_total, p.payment_total - i.items_total AS difference
FROM (SELECT order_id, sum(price + freight_value) AS items_total FROM core_order_items GROUP BY order_id) i
FULL OUTER JOIN payments_by_order p ON p.order_id = i.order_id
WHERE (i.items_total IS NULL) <> (p.payment_total IS NULL) OR i.items_total <> p.payment_total"""),
}
