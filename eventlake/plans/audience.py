"""Jobs about viewers, over the views that pass the strict silver rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators import audience, quality
from eventlake.plans.bronze import SILVER_CLEAN_EVENTS_SQL, clean_events_sql, silver_clean_events
from eventlake.plans.topic import BRONZE_BACKFILL_SQL, bronze_backfill


def viewer_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each user's visits, parted by pauses of 30 minutes or more: how long they last and how much is viewed."""
    return audience.sessions(silver_clean_events(spark, root))


VIEWER_SESSIONS_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM ({SILVER_CLEAN_EVENTS_SQL}) c),
     p AS (SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS before FROM v),
     s AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR event_time - before >= INTERVAL 30 MINUTE)
                       OVER (PARTITION BY user_id ORDER BY event_time) AS session FROM p)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS views,
       count(DISTINCT product_id) AS products, count(DISTINCT category) AS categories
FROM s GROUP BY user_id, session
"""


def next_product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """For every product, the ten products that most viewers went on to view next."""
    return audience.next_products(silver_clean_events(spark, root))


NEXT_PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM ({SILVER_CLEAN_EVENTS_SQL}) c),
     s AS (SELECT user_id, product_id, lead(product_id) OVER (
                  PARTITION BY user_id ORDER BY event_time, encode(event_id), product_id) AS next_product_id FROM v),
     n AS (SELECT product_id, next_product_id, count(DISTINCT user_id) AS viewers
           FROM s WHERE product_id <> next_product_id GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY viewers DESC, next_product_id) AS rank FROM n)
SELECT product_id, rank, next_product_id, viewers FROM r WHERE rank <= 10
"""


def audience_reach(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users and views per day and category, with totals per day, per category and overall."""
    return audience.reach(silver_clean_events(spark, root))


AUDIENCE_REACH_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM ({SILVER_CLEAN_EVENTS_SQL}) c)
SELECT CAST(event_time AS DATE) AS day, category, count(DISTINCT user_id) AS viewers, count(*) AS views
FROM v GROUP BY CUBE (day, category) HAVING count(*) > 0
"""


def personal_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """For every user, ten products they haven't viewed yet, judged by what viewers of the same products viewed next."""
    views = silver_clean_events(spark, root)
    return audience.recommend(views, audience.next_products(views))


PERSONAL_RECOMMENDATIONS_SQL = f"""
WITH v AS (SELECT DISTINCT user_id, product_id FROM ({SILVER_CLEAN_EVENTS_SQL}) c),
     c AS (SELECT user_id, next_product_id AS product_id, CAST(sum(viewers) AS BIGINT) AS score
           FROM v JOIN ({NEXT_PRODUCT_RECOMMENDATIONS_SQL}) l USING (product_id) GROUP BY ALL),
     r AS (SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS rank, product_id, score
           FROM c ANTI JOIN v USING (user_id, product_id))
SELECT * FROM r WHERE rank <= 10
"""


def trending_products(spark: SparkSession, root: str) -> DataFrame:
    """For every hour, the ten products whose audience grew most over the hour before."""
    return audience.trending(silver_clean_events(spark, root))


TRENDING_PRODUCTS_SQL = f"""
WITH h AS (SELECT date_trunc('hour', event_time) AS hour_start, product_id, count(DISTINCT user_id) AS viewers
           FROM ({SILVER_CLEAN_EVENTS_SQL}) c GROUP BY ALL),
     g AS (SELECT h.*, coalesce(p.viewers, 0) AS previous_viewers
           FROM h LEFT JOIN h p ON p.product_id = h.product_id AND p.hour_start = h.hour_start - INTERVAL 1 HOUR),
     r AS (SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY viewers - previous_viewers DESC, product_id) AS rank,
                  product_id, viewers, previous_viewers
           FROM g WHERE viewers > previous_viewers)
SELECT * FROM r WHERE rank <= 10
"""


def viewer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many users first seen on a day return on each later day, over landed views and the topic's newer records."""
    newer = quality.clean_events(bronze_backfill(spark, root))
    return audience.retention(silver_clean_events(spark, root).unionByName(newer))


VIEWER_RETENTION_SQL = f"""
WITH v AS ({SILVER_CLEAN_EVENTS_SQL} UNION ALL {clean_events_sql(BRONZE_BACKFILL_SQL)}),
     d AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day FROM v),
     f AS (SELECT user_id, min(day) AS cohort_day FROM d GROUP BY user_id),
     n AS (SELECT cohort_day, count(*) AS cohort_viewers FROM f GROUP BY cohort_day)
SELECT cohort_day, day, cohort_viewers, count(*) AS viewers, count(*) / cohort_viewers AS share
FROM d JOIN f USING (user_id) JOIN n USING (cohort_day) GROUP BY cohort_day, day, cohort_viewers
"""
