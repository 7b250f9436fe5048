"""Date and service category dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimyard.functions.codes import SERVICE_CATEGORIES
from claimyard.functions.dates import date_literal, in_range, is_month, month_start
from claimyard.functions.sql import literal, to_aliased_columns

FIRST_DAY = date(2018, 1, 1)
LAST_DAY = date(2027, 12, 31)

# String columns of the date dimension and their format patterns.
_DATE_FORMATS = {
    "year_month": "yyyyMM",
    "year_month_text": "yyyy-MM",
    "date_text": "yyyy-MM-dd",
    "month_name_year": "MMM yyyy",
    "month_name": "MMMM",
    "day_name": "EEEE",
    "year_quarter": "yyyy-'Q'Q",
}


def build_date_dimension(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Build one row per day, with weekdays from 1 (Sunday) to 7 (Saturday) and ISO week numbers."""
    days_df = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return days_df.selectExpr(
        f"date_add({date_literal(start_date)}, int(id)) AS date_key"
    ).selectExpr(
        "date_key",
        *(
            f"{part}(date_key) AS {part}"
            for part in ("year", "quarter", "month", "day")
        ),
        "dayofweek(date_key) AS day_of_week",
        "weekofyear(date_key) AS week_of_year",
        *(
            f"date_format(date_key, {literal(pattern)}) AS {name}"
            for name, pattern in _DATE_FORMATS.items()
        ),
    )


def build_service_category_dimension(spark: SparkSession) -> DataFrame:
    """Return the five service categories with their keys and descriptions."""
    values_sql = ", ".join(
        f"({key}, {literal(name)}, {literal(description)})"
        for key, name, description in SERVICE_CATEGORIES
    )
    columns = "category_key, service_category, category_description"
    return spark.sql(f"VALUES {values_sql} AS categories({columns})").coalesce(1)


def filter_to_calendar_range(claims_df: DataFrame) -> DataFrame:
    """Keep claims whose month falls within the date dimension's range."""
    return claims_df.filter(in_range("claim_month", FIRST_DAY, LAST_DAY))


def with_claim_row_count(dates_df: DataFrame, raw_claims_df: DataFrame) -> DataFrame:
    """Add ``claim_rows``, the raw claim count per date. Claims join on the first day of their month."""
    monthly_counts_df = (
        raw_claims_df.filter(is_month("claim_from_month"))
        .groupBy("claim_from_month")
        .agg(*to_aliased_columns(claim_rows="count(*)"))
        .selectExpr(f"{month_start('claim_from_month')} AS date_key", "claim_rows")
    )
    return dates_df.join(monthly_counts_df, "date_key", "left").fillna(0, "claim_rows")
