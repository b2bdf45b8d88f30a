"""Jobs that follow customers over time: labels as they were known, activity
before each order, the wait for the next order and orders placed twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regulars.operators import timeline
from regulars.operators.cleaning import drop_all_duplicates
from regulars.plans.feed_jobs import READ_LABELS_CSV_SQL, READ_ORDERS_CSV_SQL
from regulars.schemas import KEY, ORDER_COLUMNS
from regulars.sources import feeds
from regulars.sources.tables import read_feed, read_labels, read_orders

DISTINCT_ORDERS = "SELECT * EXCLUDE (copies) FROM (SELECT *, count(*) AS copies FROM order_history GROUP BY ALL) WHERE copies = 1"


def landed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Valid order lines of both feeds with the time their file first arrived."""
    lines = read_feed(spark, folder, "order_feed").unionByName(read_feed(spark, folder, "order_drops"))
    return feeds.parse_order_lines(feeds.first_deliveries(lines), keep=["arrived_at"])[0]


def landed_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Valid label lines with the time their file first arrived."""
    return feeds.parse_label_lines(feeds.first_deliveries(read_feed(spark, folder, "label_feed")), keep=["arrived_at"])[0]


def label_at_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """The label in force when each landed order arrived."""
    orders = landed_orders(spark, folder).select("file_name", "line_no", KEY, "order_date", "arrived_at")
    labelled = timeline.labels_in_force(orders, landed_labels(spark, folder), read_labels(spark, folder))
    return labelled.select("file_name", "line_no", KEY, "order_date", "arrived_at", "label_in_force", "labelled_at")


LABEL_AT_ARRIVAL_SQL = f"""
WITH orders AS ({READ_ORDERS_CSV_SQL.replace("order_feed", "(SELECT * FROM order_feed UNION ALL SELECT * FROM order_drops)")}),
revisions AS ({READ_LABELS_CSV_SQL}),
arrivals AS (SELECT file_name, min(arrived_at)::TIMESTAMP AS arrived_at
             FROM (SELECT * FROM order_feed UNION ALL SELECT * FROM order_drops UNION ALL SELECT * FROM label_feed) GROUP BY file_name),
revised AS (SELECT r.*, a.arrived_at AS labelled_at FROM revisions r JOIN arrivals a USING (file_name)),
latest AS (
  SELECT o.file_name, o.line_no, r.is_returning_customer, r.labelled_at,
         row_number() OVER (PARTITION BY o.file_name, o.line_no, o.copy ORDER BY r.labelled_at DESC, r.file_name DESC, r.line_no DESC) AS place, o.copy
  FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_no) AS copy FROM orders) o
  JOIN arrivals a USING (file_name) JOIN revised r ON r.customer_id = o.customer_id AND r.labelled_at <= a.arrived_at)
SELECT o.file_name, o.line_no, o.customer_id, o.order_date, a.arrived_at,
       coalesce(l.is_returning_customer, b.label) AS label_in_force, l.labelled_at
FROM orders o JOIN arrivals a USING (file_name)
LEFT JOIN (SELECT * FROM latest WHERE place = 1 AND copy = 1) l ON l.file_name = o.file_name AND l.line_no = o.line_no
LEFT JOIN (SELECT customer_id, max(is_returning_customer) AS label FROM customer_labels GROUP BY customer_id) b ON b.customer_id = o.customer_id"""


def rolling_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and spend in the 30 and 90 days before each day a customer ordered on."""
    return timeline.rolling_activity(drop_all_duplicates(read_orders(spark, folder)))


ROLLING_ACTIVITY_SQL = f"""
WITH days AS (
  SELECT customer_id, order_date, count(*) AS orders,
         coalesce(sum(amount_paid) FILTER (WHERE amount_paid::VARCHAR NOT ILIKE '%nan%'), 0) AS spend
  FROM ({DISTINCT_ORDERS}) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL)
SELECT a.customer_id, a.order_date, a.orders,
       coalesce(sum(b.orders) FILTER (WHERE a.order_date - b.order_date <= 30), 0)::BIGINT AS orders_30d,
       coalesce(sum(b.spend) FILTER (WHERE a.order_date - b.order_date <= 30), 0)::DOUBLE AS spend_30d,
       coalesce(sum(b.orders), 0)::BIGINT AS orders_90d, coalesce(sum(b.spend), 0)::DOUBLE AS spend_90d
FROM days a LEFT JOIN days b ON a.customer_id = b.customer_id AND a.order_date - b.order_date BETWEEN 1 AND 90
GROUP BY ALL"""


def time_to_next_order(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated share of new customers who have ordered again after n days."""
    return timeline.time_to_next_order(drop_all_duplicates(read_orders(spark, folder)))


TIME_TO_NEXT_ORDER_SQL = f"""
WITH orders AS (SELECT DISTINCT customer_id, order_date FROM ({DISTINCT_ORDERS}) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
firsts AS (SELECT customer_id, min(order_date) AS first FROM orders GROUP BY customer_id),
waits AS (
  SELECT f.customer_id, count(o.order_date) > 0 AS again,
         (coalesce(min(o.order_date), (SELECT max(order_date) FROM orders)) - f.first)::INT AS days
  FROM firsts f LEFT JOIN orders o ON o.customer_id = f.customer_id AND o.order_date > f.first GROUP BY f.customer_id, f.first),
steps AS (
  SELECT d.days, (SELECT count(*) FROM waits w WHERE w.days >= d.days) AS at_risk, d.returned
  FROM (SELECT days, count(*) AS returned FROM waits WHERE again GROUP BY days) d)
SELECT a.days, a.at_risk, a.returned, 1 - (SELECT product(1 - b.returned / b.at_risk) FROM steps b WHERE b.days <= a.days) AS share_returned
FROM steps a"""


def possible_double_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that a customer may have placed twice by mistake."""
    return timeline.similar_orders(drop_all_duplicates(read_orders(spark, folder)))


POSSIBLE_DOUBLE_BOOKINGS_SQL = f"""
WITH numbered AS (
  SELECT *, row_number() OVER () AS id, epoch(order_date) / 3600 + order_hour AS hours, round(round(amount_paid, 4) * 10000)::BIGINT AS units
  FROM ({DISTINCT_ORDERS})
  WHERE is_failed = 0 AND order_hour IS NOT NULL AND restaurant_id IS NOT NULL AND amount_paid::VARCHAR NOT ILIKE '%nan%')
SELECT a.customer_id, a.order_date, a.order_hour, a.restaurant_id, a.amount_paid, count(*) AS similar_orders
FROM numbered a JOIN numbered b ON a.customer_id = b.customer_id AND a.restaurant_id = b.restaurant_id AND a.id != b.id
     AND abs(a.hours - b.hours) <= 24 AND abs(a.units - b.units) <= 5000
GROUP BY a.id, a.customer_id, a.order_date, a.order_hour, a.restaurant_id, a.amount_paid"""


def point_in_time_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Landed labels with the features of their customers as known at the time."""
    return timeline.features_when_labelled(read_orders(spark, folder), landed_orders(spark, folder), landed_labels(spark, folder))


_COLUMNS = ", ".join(ORDER_COLUMNS)
POINT_IN_TIME_TRAINING_SET_SQL = f"""
WITH landed AS ({READ_ORDERS_CSV_SQL.replace("order_feed", "(SELECT * FROM order_feed UNION ALL SELECT * FROM order_drops)")}),
labels AS ({READ_LABELS_CSV_SQL}),
arrivals AS (SELECT file_name, min(arrived_at)::TIMESTAMP AS arrived_at
             FROM (SELECT * FROM order_feed UNION ALL SELECT * FROM order_drops UNION ALL SELECT * FROM label_feed) GROUP BY file_name),
lines AS (SELECT l.*, a.arrived_at AS labelled_at, row_number() OVER () AS id FROM labels l JOIN arrivals a USING (file_name)),
orders AS (SELECT {_COLUMNS}, TIMESTAMP '1970-01-01' AS arrived_at FROM order_history
           UNION ALL SELECT {_COLUMNS}, arrived_at FROM landed JOIN arrivals USING (file_name)),
known AS (SELECT l.id, {", ".join("o." + c for c in ORDER_COLUMNS)} FROM lines l JOIN orders o ON o.customer_id = l.customer_id AND o.arrived_at <= l.labelled_at),
single AS (SELECT * FROM known GROUP BY ALL HAVING count(*) = 1),
found AS (
  SELECT id, count(*) AS order_count, coalesce(sum(is_failed), 0)::BIGINT AS is_failed_sum,
         coalesce(sum(amount_paid) FILTER (WHERE amount_paid::VARCHAR NOT ILIKE '%nan%'), 0)::DOUBLE AS amount_paid_sum,
         count(DISTINCT restaurant_id) AS restaurant_id_nunique, min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM single GROUP BY id)
SELECT l.file_name, l.line_no, l.labelled_at, l.customer_id, l.is_returning_customer, f.order_count, f.is_failed_sum, f.amount_paid_sum,
       f.restaurant_id_nunique, f.first_order_date, f.last_order_date, (l.labelled_at::DATE - f.last_order_date)::INT AS days_since_last_order
FROM lines l JOIN found f USING (id)"""
