"""Shared DuckDB SQL fragments used by the reference queries.

NaN is detected through its text form: DuckDB's isnan() does not recognise
every NaN bit pattern that Parquet writers produce.

The reference queries restate a job's result in plain SQL over the stored
tables (registered as views under their table names), so the Spark plans can
be checked against an independent engine.
"""

# Order rows with every repeated row value removed (all copies), NaN as NULL.
CLEAN_ORDERS_CTE = """
counted AS (
  SELECT customer_id, order_date, order_hour, customer_order_rank, is_failed, voucher_amount,
         delivery_fee, amount_paid, restaurant_id, city_id, payment_id, platform_id,
         transmission_id, count(*) AS copies
  FROM order_history GROUP BY ALL
), clean AS (
  SELECT customer_id, order_date, order_hour,
         CASE WHEN (customer_order_rank::VARCHAR ILIKE '%nan%') THEN NULL ELSE customer_order_rank END AS customer_order_rank,
         is_failed,
         CASE WHEN (voucher_amount::VARCHAR ILIKE '%nan%') THEN NULL ELSE voucher_amount END AS voucher_amount,
         CASE WHEN (delivery_fee::VARCHAR ILIKE '%nan%') THEN NULL ELSE delivery_fee END AS delivery_fee,
         CASE WHEN (amount_paid::VARCHAR ILIKE '%nan%') THEN NULL ELSE amount_paid END AS amount_paid,
         restaurant_id, city_id, payment_id, platform_id, transmission_id
  FROM counted WHERE copies = 1 AND customer_id IS NOT NULL
), enriched AS (
  SELECT *,
         CASE WHEN customer_order_rank IS NULL THEN 1 ELSE 0 END AS is_null_rank,
         CASE WHEN voucher_amount > 0 THEN 1 ELSE 0 END AS has_voucher,
         year(order_date) AS yr,
         CASE WHEN order_hour < 8 THEN 'night' WHEN order_hour < 16 THEN 'day'
              WHEN order_hour >= 16 THEN 'evening' END AS hour_class
  FROM clean
), labels AS (
  SELECT DISTINCT customer_id, is_returning_customer FROM customer_labels WHERE customer_id IS NOT NULL
)"""

# The 37 per-customer aggregates over ``enriched``.
SUMMARY_SELECT = """
  SELECT customer_id,
    min(customer_order_rank) AS customer_order_rank_min, max(customer_order_rank) AS customer_order_rank_max,
    median(customer_order_rank) AS customer_order_rank_median,
    min(voucher_amount) AS voucher_amount_min, max(voucher_amount) AS voucher_amount_max,
    median(voucher_amount) AS voucher_amount_median,
    min(amount_paid) AS amount_paid_min, max(amount_paid) AS amount_paid_max,
    median(amount_paid) AS amount_paid_median,
    min(delivery_fee) AS delivery_fee_min, max(delivery_fee) AS delivery_fee_max,
    median(delivery_fee) AS delivery_fee_median,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    coalesce(sum(customer_order_rank), 0)::DOUBLE AS customer_order_rank_sum,
    sum(is_null_rank)::BIGINT AS is_null_rank_sum,
    sum(CASE WHEN yr = 2017 THEN 1 ELSE 0 END)::BIGINT AS is_2017_sum,
    sum(CASE WHEN yr = 2016 THEN 1 ELSE 0 END)::BIGINT AS is_2016_sum,
    sum(CASE WHEN yr = 2015 THEN 1 ELSE 0 END)::BIGINT AS is_2015_sum,
    coalesce(sum(is_failed), 0)::BIGINT AS is_failed_sum,
    sum(has_voucher)::BIGINT AS has_voucher_sum,
    coalesce(sum(voucher_amount), 0)::DOUBLE AS voucher_amount_sum,
    coalesce(sum(amount_paid), 0)::DOUBLE AS amount_paid_sum,
    coalesce(sum(delivery_fee), 0)::DOUBLE AS delivery_fee_sum,
    sum(CASE WHEN hour_class = 'day' THEN 1 ELSE 0 END)::BIGINT AS hour_class_day_sum,
    sum(CASE WHEN hour_class = 'evening' THEN 1 ELSE 0 END)::BIGINT AS hour_class_evening_sum,
    sum(CASE WHEN hour_class = 'night' THEN 1 ELSE 0 END)::BIGINT AS hour_class_night_sum,
    count(DISTINCT restaurant_id) AS restaurant_id_nunique, count(DISTINCT city_id) AS city_id_nunique,
    count(DISTINCT payment_id) AS payment_id_nunique, count(DISTINCT platform_id) AS platform_id_nunique,
    count(DISTINCT transmission_id) AS transmission_id_nunique,
    count(DISTINCT yr) AS year_nunique, count(DISTINCT dayname(order_date)) AS week_day_nunique,
    count(DISTINCT strftime(order_date, '%Y-%m')) AS month_nunique,
    count(DISTINCT order_date) AS order_date_nunique,
    count(*) AS order_count
  FROM enriched GROUP BY customer_id"""

# The 50-column feature table as CTE ``features`` (needs CLEAN_ORDERS_CTE first).
FEATURES_CTE = f"""
, aggregated AS ({SUMMARY_SELECT}
), summary AS (
  SELECT a.*, l.is_returning_customer FROM aggregated a JOIN labels l USING (customer_id)
), bounds AS (
  SELECT min(last_order_date) AS lo, max(last_order_date) AS hi FROM summary
), features AS (
  SELECT customer_id,
    coalesce(customer_order_rank_min, 0) AS customer_order_rank_min,
    coalesce(customer_order_rank_max, 0) AS customer_order_rank_max,
    coalesce(customer_order_rank_median, 0) AS customer_order_rank_median,
    voucher_amount_min, voucher_amount_max, voucher_amount_median,
    amount_paid_min, amount_paid_max, amount_paid_median,
    delivery_fee_min, delivery_fee_max, delivery_fee_median,
    first_order_date, last_order_date, customer_order_rank_sum, is_null_rank_sum,
    is_2017_sum, is_2016_sum, is_2015_sum, is_failed_sum, has_voucher_sum,
    voucher_amount_sum, amount_paid_sum, delivery_fee_sum,
    hour_class_day_sum, hour_class_evening_sum, hour_class_night_sum,
    restaurant_id_nunique, city_id_nunique, payment_id_nunique, platform_id_nunique,
    transmission_id_nunique, year_nunique, week_day_nunique, month_nunique, order_date_nunique,
    order_count, is_returning_customer,
    (last_order_date - first_order_date)::INT AS tenure_days,
    CASE WHEN order_date_nunique = 1 AND order_count > 1 THEN 1 ELSE 0 END AS all_orders_same_day,
    CASE WHEN order_date_nunique < order_count THEN 1 ELSE 0 END AS has_multi_order_day,
    CASE WHEN hi = lo THEN NULL
         ELSE 1 - (hi - last_order_date)::DOUBLE / (hi - lo)::DOUBLE END AS recency_score,
    CASE WHEN is_2017_sum > 0 THEN 1 ELSE 0 END AS active_2017,
    CASE WHEN is_2016_sum > 0 THEN 1 ELSE 0 END AS active_2016,
    CASE WHEN is_2015_sum > 0 THEN 1 ELSE 0 END AS active_2015,
    concat_ws(';', CASE WHEN is_2015_sum > 0 THEN 'Is2015binary' END,
                   CASE WHEN is_2016_sum > 0 THEN 'Is2016binary' END,
                   CASE WHEN is_2017_sum > 0 THEN 'Is2017binary' END) AS active_years,
    CASE WHEN order_count > 1 THEN 1 ELSE 0 END AS is_repeat_buyer,
    year(last_order_date)::INT AS last_order_year, year(first_order_date)::INT AS first_order_year
  FROM summary, bounds
)"""
