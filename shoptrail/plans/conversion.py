"""Purchase conversion and repeat-purchase metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.codes import CART, FAVOURITE, PURCHASE, SALE_DAY
from shoptrail.functions.days import calendar_date, is_four_digits
from shoptrail.functions.numbers import ratio
from shoptrail.operators.filters import drop_null_rows, filter_purchases


def compute_presale_conversion(log: DataFrame, day: str = SALE_DAY) -> DataFrame:
    """Compute per-merchant conversion of user-item pairs carted or favourited before ``day`` to purchases on it."""
    keys = ("seller_id", "user_id", "item_id")
    action = F.col("action_type")
    event_day = F.col("time_stamp")
    is_presale_interest = (
        action.isin(CART, FAVOURITE) & (event_day < day) & is_four_digits(event_day)
    )
    is_sale_purchase = (action == PURCHASE) & (event_day == day)
    return (
        drop_null_rows(log, keys)
        .filter(is_presale_interest | is_sale_purchase)
        .groupBy(*keys)
        .agg(
            F.bool_or(action != PURCHASE).alias("interested"),
            F.bool_or(action == PURCHASE).alias("bought"),
        )
        .filter("interested")
        .groupBy("seller_id")
        .agg(F.count("*").alias("interests"), F.count_if("bought").alias("converted"))
        .withColumn("rate", ratio("converted", "interests"))
    )


def compute_merchant_repeat_cohorts(log: DataFrame, day: str = SALE_DAY) -> DataFrame:
    """Compute repeat-purchase metrics per merchant and month of first purchase.

    Reports new buyers, repeat buyers, buyers returning on ``day``, repeat rate and median days to second purchase.
    Only valid calendar dates count, and same-day purchases are not repeats. A buyer's date set and a cohort's median
    buffer hold at most 366 entries, so aggregation state stays bounded even for crawlers and very large merchants.
    """
    purchases = filter_purchases(log).select(
        "seller_id", "user_id", calendar_date(F.col("time_stamp")).alias("date")
    )
    dates = F.sort_array(F.collect_set("date")).alias("dates")
    buyers = drop_null_rows(purchases).groupBy("seller_id", "user_id").agg(dates)

    first_date = F.get("dates", 0)
    second_date = F.get("dates", 1)
    sale_date = calendar_date(F.lit(day))
    return buyers.groupBy("seller_id", F.month(first_date).alias("first_month")).agg(
        F.count("*").alias("new_buyers"),
        F.count(second_date).alias("repeat_buyers"),
        F.count_if(
            F.array_contains("dates", sale_date) & (first_date != sale_date)
        ).alias("sale_day_returners"),
        ratio(F.count(second_date), F.count("*")).alias("repeat_rate"),
        F.median(F.datediff(second_date, first_date)).alias("median_days"),
    )
