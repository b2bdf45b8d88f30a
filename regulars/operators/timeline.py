"""What was known about a customer at some time, and how their orders follow
one another.

One customer (the guest account) may place a third of all orders, so no step
gathers a customer's orders in one task.  Orders are first counted by customer and
day, or by customer and arrival of a file; what is then sorted per customer grows
with the calendar or the number of files, not with the orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.columns import nan_to_null
from regulars.schemas import KEY, LABEL


def labels_in_force(orders: DataFrame, revisions: DataFrame, base: DataFrame) -> DataFrame:
    """Add ``label_in_force`` and ``labelled_at`` to orders with ``arrived_at``.

    An order gets the customer's latest revision that arrived no later than itself;
    of several with the same arrival, the one with the greatest ``file_name``, then
    ``line_no``.  Without one it gets the label in ``base``, whose ``labelled_at`` is
    null, and without that null.

    The lookup runs once for each customer and arrival time, along one timeline of
    orders and revisions, and its result is joined to the orders on both.
    """
    seen = orders.select(KEY, "arrived_at", F.lit(None).cast("struct<file_name:string,line_no:bigint,label:int>").alias("revision"))
    revised = revisions.select(KEY, "arrived_at", F.struct("file_name", "line_no", F.col(LABEL).alias("label")).alias("revision"))
    points = seen.unionByName(revised).groupBy(KEY, "arrived_at").agg(F.max("revision").alias("revision"))
    revision = F.when(F.col("revision").isNotNull(), F.struct(F.col("revision.label"), F.col("arrived_at").alias("at")))
    so_far = Window.partitionBy(KEY).orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timeline = points.select(KEY, "arrived_at", F.last(revision, ignorenulls=True).over(so_far).alias("latest"))
    first = base.groupBy(KEY).agg(F.max(LABEL).alias("first_label"))
    label = F.when(F.col("latest").isNotNull(), F.col("latest.label")).otherwise(F.col("first_label"))
    in_force = timeline.join(first, KEY, "left").select(KEY, "arrived_at", label.alias("label_in_force"), F.col("latest.at").alias("labelled_at"))
    return orders.join(in_force, [KEY, "arrived_at"])


def rolling_activity(orders: DataFrame, spans: Sequence[int] = (30, 90)) -> DataFrame:
    """One row per customer and day with orders: their number, and for each span of
    days before that day the customer's orders and spend.

    The day itself and later ones never count, so the row of a day stays as it is.
    Missing amounts add nothing.  Orders without customer or date are left out.
    """
    paid = F.coalesce(F.sum(nan_to_null("amount_paid")), F.lit(0.0))
    days = orders.where(F.col(KEY).isNotNull() & F.col("order_date").isNotNull()).groupBy(KEY, "order_date").agg(F.count("*").alias("orders"), paid.alias("spend"))
    by_day = Window.partitionBy(KEY).orderBy(F.unix_date("order_date"))
    columns = []
    for n in spans:
        before = by_day.rangeBetween(-n, -1)
        columns += [F.coalesce(F.sum(c).over(before), F.lit(zero)).alias(f"{c}_{n}d") for c, zero in (("orders", 0), ("spend", 0.0))]
    return days.select(KEY, "order_date", "orders", *columns)


def time_to_next_order(orders: DataFrame) -> DataFrame:
    """The share of customers who have ordered again ``days`` after their first
    order day, estimated by Kaplan and Meier's method.

    Customers who have not ordered on a second day count as waiting until the last
    day of the table.  One row per number of days after which somebody came back.
    """
    dated = orders.where(F.col(KEY).isNotNull() & F.col("order_date").isNotNull())
    # A customer's set of days is bounded by the calendar and merged before the shuffle.
    first_two = F.slice(F.sort_array(F.collect_set("order_date")), 1, 2)
    customers = dated.groupBy(KEY).agg(first_two.alias("days"))
    last_day = dated.agg(F.max("order_date")).scalar()
    again = F.size("days") == 2
    waits = customers.select(F.datediff(F.when(again, F.col("days")[1]).otherwise(last_day), F.col("days")[0]).alias("days"), again.cast("long").alias("returned"))
    counts = waits.groupBy("days").agg(F.count("*").alias("customers"), F.sum("returned").alias("returned"))
    longest = Window.orderBy(F.desc("days"))  # a row per day of the calendar
    at_risk = counts.select("days", F.sum("customers").over(longest).alias("at_risk"), "returned").where("returned > 0")
    still_waiting = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "at_risk", "returned", (1 - still_waiting).alias("share_returned"))


def similar_orders(orders: DataFrame, max_difference: float = 0.5) -> DataFrame:
    """Successful orders that may have been placed twice: the customer has others
    from the same restaurant at most 24 hours apart and ``max_difference`` in price.

    Returns a row per such order with the number of the others.  Nothing is paired:
    orders are counted by customer, restaurant, hour and price, each day is put
    beside the days around it, and running counts along the price are looked up at
    both ends of the price range.  A busy account thus costs as much per order as a
    quiet one.
    """
    usable = (F.col("is_failed") == 0) & F.col("order_hour").isNotNull() & F.col("restaurant_id").isNotNull()
    price = nan_to_null("amount_paid")
    own = [KEY, "order_date", "order_hour", "restaurant_id", "amount_paid"]
    place = [KEY, "restaurant_id", "day"]
    counted = orders.where(usable & price.isNotNull() & F.col(KEY).isNotNull() & F.col("order_date").isNotNull()).groupBy(*own).agg(F.count("*").alias("n"))
    units = F.round(F.round("amount_paid", 4) * 10_000).cast("long")
    spread = round(max_difference * 10_000)
    hour, n = F.col("order_hour"), F.col("n")

    def event(days: int, at, sort: int, first_hour, last_hour, sign: int):
        """A count valid for orders between two hours of a day, or with a sign a lookup."""
        fields = {"day": F.unix_date("order_date") + days, "at": at, "sort": F.lit(sort), "first_hour": first_hour, "last_hour": last_hour, "sign": F.lit(sign)}
        return F.struct(*(c.cast("long").alias(name) for name, c in fields.items()))

    events = F.array(
        event(0, units, 1, F.lit(0), F.lit(23), 0),
        event(1, units, 1, F.lit(0), hour, 0),  # tomorrow's orders up to this hour are within 24 hours
        event(-1, units, 1, hour, F.lit(23), 0),
        event(0, units - spread, 0, hour, hour, -1),
        event(0, units + spread, 2, hour, hour, 1),
    )
    laid_out = counted.select(*own, "n", F.explode(events).alias("e")).select(*own, "n", "e.*").repartition(*place)
    along = Window.partitionBy(*place).orderBy("at", "sort").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = F.array(*(F.sum(F.when((F.col("sign") == 0) & F.lit(h).between(F.col("first_hour"), F.col("last_hour")), n).otherwise(0)).over(along) for h in range(24)))
    found = laid_out.select(*own, *place[2:], "n", "sign", counts.alias("counts")).where("sign != 0")
    others = F.sum(F.col("sign") * F.col("counts")[hour]) - 1
    similar = found.groupBy(*place, "order_date", "order_hour", "amount_paid", "n").agg(others.alias("similar_orders")).where("similar_orders > 0")
    return similar.select(*own, "similar_orders", F.explode(F.sequence(F.lit(1), n)).alias("copy")).drop("copy")


def features_when_labelled(history: DataFrame, landed: DataFrame, labels: DataFrame) -> DataFrame:
    """Each label line with the customer's features as they were known when it arrived.

    ``history`` was known from the start, ``landed`` orders and ``labels`` have their
    ``arrived_at``.  Rows equal in all order columns cancel out, but only once the
    second has arrived: a row counts from its own arrival to that of its first copy.
    So the features of a label never change with what lands later.  Labels of
    customers without such orders are left out.

    Orders are added up by day, restaurant and the time they count for, before they
    meet the few times at which their customer was labelled.
    """
    start = F.lit(0).cast("timestamp")
    columns = history.columns
    rows = history.withColumn("arrived_at", start).unionByName(landed.select(*columns, "arrived_at")).where(F.col(KEY).isNotNull())
    copies = rows.groupBy(*columns, "arrived_at").agg(F.count("*").alias("n"))
    # Two copies at one time cancel out at once; of later arrivals only the second matters.
    arrivals = F.sort_array(F.collect_list(F.struct("arrived_at", "n")))
    orders = copies.groupBy(*columns).agg(arrivals.alias("arrivals")).where("arrivals[0].n = 1")
    counted = orders.select(*columns, F.col("arrivals")[0]["arrived_at"].alias("since"), F.get("arrivals", F.lit(1))["arrived_at"].alias("until"))

    def sums(order_count):
        return [
            order_count.alias("order_count"),
            F.sum("is_failed").alias("is_failed"),
            F.sum("amount_paid").alias("amount_paid"),
            F.min("first_order_date").alias("first_order_date"),
            F.max("last_order_date").alias("last_order_date"),
        ]

    daily = counted.withColumns({"amount_paid": nan_to_null("amount_paid"), "first_order_date": F.col("order_date"), "last_order_date": F.col("order_date")})
    daily = daily.groupBy(KEY, "restaurant_id", "order_date", "since", "until").agg(*sums(F.count("*")))
    times = labels.select(F.col(KEY).alias("_customer"), F.col("arrived_at").alias("labelled_at")).distinct()
    known = (F.col(KEY) == F.col("_customer")) & (F.col("since") <= F.col("labelled_at")) & (F.col("until").isNull() | (F.col("until") > F.col("labelled_at")))
    by_restaurant = daily.join(times, known).groupBy(KEY, "labelled_at", "restaurant_id").agg(*sums(F.sum("order_count")))
    found = by_restaurant.groupBy(KEY, "labelled_at").agg(*sums(F.sum("order_count")), F.count("restaurant_id").alias("restaurant_id_nunique"))
    day = F.floor(F.unix_micros("labelled_at") / 86_400_000_000)  # in UTC, whatever the session's time zone
    return labels.withColumnRenamed("arrived_at", "labelled_at").join(found, [KEY, "labelled_at"]).select(
        "file_name", "line_no", "labelled_at", KEY, LABEL, "order_count",
        F.coalesce("is_failed", F.lit(0)).cast("bigint").alias("is_failed_sum"),
        F.coalesce("amount_paid", F.lit(0.0)).alias("amount_paid_sum"),
        "restaurant_id_nunique", "first_order_date", "last_order_date",
        (day - F.unix_date("last_order_date")).cast("int").alias("days_since_last_order"),
    )
