"""Selection and formatting of decisions for the dashboard feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.money import amount_text, is_finite
from paysieve.functions.times import parse_instant, format_utc
from paysieve.operators.latest import top_per_group
from paysieve.records import ARRIVAL_SCHEMA, Schema
from paysieve.rules import ACCEPTED
from paysieve.session import merge_bucket

FEED_SIZE = 100

# CSS classes defined in the dashboard's style sheet.
ACCEPTED_STYLE = "aceptada"
REJECTED_STYLE = "rechazada"

DISPLAY_SCHEMA: Schema = dict.fromkeys(
    (
        "shown_time",
        "transaction_type",
        "amount_text",
        "source_entity",
        "status",
        "style",
    ),
    "string",
)


def format_for_display(decisions: DataFrame) -> DataFrame:
    """Format decisions, dropping those without a finite amount as they cannot be displayed.

    Only an exact match on `ACCEPTED` is styled as accepted, so a malformed status stands out.
    """
    display_cols = {
        "shown_time": format_utc(parse_instant(F.col("ts_text"))),
        "amount_text": amount_text(F.col("amount")),
        "style": F.when(F.col("status") == ACCEPTED, ACCEPTED_STYLE).otherwise(
            REJECTED_STYLE
        ),
    }
    displayable = decisions.filter(is_finite(F.col("amount")))
    return displayable.withColumns(display_cols).select(
        *ARRIVAL_SCHEMA, *DISPLAY_SCHEMA
    )


def get_latest_arrivals(df: DataFrame, limit: int) -> DataFrame:
    """Return the last `limit` arrivals, using a top-N per task, then per bucket, then globally."""
    order_by = [F.desc(name) for name in ARRIVAL_SCHEMA]
    bucketed = df.withColumn("_bucket", merge_bucket(df.sparkSession))
    latest_per_bucket = top_per_group(bucketed, ["_bucket"], order_by, limit, "_rank")
    return latest_per_bucket.select(*df.columns).orderBy(*order_by).limit(limit)


def newest(df: DataFrame, limit: int = FEED_SIZE) -> DataFrame:
    """Return the last `limit` arrivals with a `feed_rank`, where 1 is the most recent."""
    latest = get_latest_arrivals(df, limit)
    other_cols = [name for name in df.columns if name not in ARRIVAL_SCHEMA]
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(*ARRIVAL_SCHEMA, *other_cols)), asc=False
    )
    ranked = latest.agg(sorted_rows.alias("rows")).select(F.posexplode("rows"))
    return ranked.select((F.col("pos") + 1).alias("feed_rank"), "col.*")
