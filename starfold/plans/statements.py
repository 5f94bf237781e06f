"""Monthly statements of the taxes and surcharges that licensed companies collected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfold.functions.trips import known_licence, month_start
from starfold.operators.broadcast import sized_broadcast
from starfold.sources.files import read_table
from starfold.sources.landing import BATCH, RUN

AMOUNTS = ("bcf", "sales_tax", "congestion_surcharge", "airport_fee")


def known_runs(trips: DataFrame) -> DataFrame:
    """For each month in which trips landed, the run that counts for each load date.

    That is the latest one by the month's end. ``next_month`` is the month of the
    following statement, NULL for the last.
    """
    runs = trips.select(BATCH, RUN).distinct().withColumn("month", month_start(F.col(RUN)))
    months = runs.select("month").distinct().withColumn(
        "next_month", F.lead("month").over(Window.orderBy("month")))
    landed = runs.select(BATCH, RUN, F.col("month").alias("landed_month"))
    return (months.join(F.broadcast(landed), F.col("landed_month") <= F.col("month"))
            .groupBy("month", "next_month", BATCH).agg(F.max(RUN).alias(RUN)))


def surcharge_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed in each company's surcharges since the last statement, by trip month.

    A statement covers all trips known at the end of its month, so late trips and
    reruns put earlier statements right; changes can be 0 or negative. Trips are
    summed per landing run first, and only these sums meet the months.
    """
    trips = read_table(spark, tables_dir, "hv_trips")

    def cents(name: str) -> Column:
        return F.coalesce(F.col(name).cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))

    sums = (trips.where(known_licence(F.col("hvfhs_license_num"))).distinct()
            .groupBy(BATCH, RUN, F.col("hvfhs_license_num").alias("licence"),
                     month_start(F.col("pickup_datetime")).alias("trip_month"))
            .agg(F.count("*").alias("trips"), *[F.sum(cents(a)).alias(a) for a in AMOUNTS]))
    known = sums.join(sized_broadcast(known_runs(trips)), [BATCH, RUN])
    # What one statement knew is taken off the next one.
    signs = F.explode(F.array(F.struct(F.col("month").alias("at"), F.lit(1).alias("sign")),
                              F.struct(F.col("next_month").alias("at"), F.lit(-1).alias("sign"))))
    changes = known.select("*", signs.alias("s")).where("s.at is not null")
    return (changes.groupBy(F.col("s.at").alias("statement_month"), "licence", "trip_month")
            .agg(F.sum(F.col("trips") * F.col("s.sign")).alias("trips"),
                 *[F.sum(F.when(F.col("s.sign") > 0, F.col(a)).otherwise(-F.col(a)))
                   .cast("decimal(18,2)").alias(a) for a in AMOUNTS]))


SURCHARGE_STATEMENTS_SQL = """
WITH months AS (SELECT month, lag(month) OVER (ORDER BY month) AS before
                FROM (SELECT DISTINCT CAST(date_trunc('month', landed_at) AS DATE) AS month
                      FROM hv_trips)),
known AS (
  SELECT m.month, t.hvfhs_license_num AS licence,
         CAST(date_trunc('month', t.pickup_datetime) AS DATE) AS trip_month, count(*) AS trips,
         sum(coalesce(CAST(bcf AS DECIMAL(18,2)), 0)) AS bcf,
         sum(coalesce(CAST(sales_tax AS DECIMAL(18,2)), 0)) AS sales_tax,
         sum(coalesce(CAST(congestion_surcharge AS DECIMAL(18,2)), 0)) AS congestion_surcharge,
         sum(coalesce(CAST(airport_fee AS DECIMAL(18,2)), 0)) AS airport_fee
  FROM months m JOIN (SELECT DISTINCT * FROM hv_trips) t
    ON t.landed_at = (SELECT max(l.landed_at) FROM (SELECT DISTINCT load_date, landed_at
                                                    FROM hv_trips) l
                      WHERE l.load_date = t.load_date AND l.landed_at < m.month + INTERVAL 1 MONTH)
  WHERE t.hvfhs_license_num IN ('HV0002', 'HV0003', 'HV0004', 'HV0005')
  GROUP BY ALL),
changes AS (SELECT month AS statement_month, * EXCLUDE (month) FROM known
            UNION ALL
            SELECT m.month, licence, trip_month, -trips, -bcf, -sales_tax, -congestion_surcharge,
                   -airport_fee
            FROM known k JOIN months m ON m.before = k.month)
SELECT statement_month, licence, trip_month, CAST(sum(trips) AS BIGINT), sum(bcf), sum(sales_tax),
       sum(congestion_surcharge), sum(airport_fee)
FROM changes GROUP BY ALL"""
