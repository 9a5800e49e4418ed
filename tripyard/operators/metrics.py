"""Trip metrics: the clean trips plus duration, calendar parts, speed and tip ratio.

Every mart reads this relation.  Values come from wall-clock fields, so they
do not move with the session time zone or across daylight-saving changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.numeric import decimal_units, rounded_ratio
from tripyard.functions.timestamps import epoch_minutes, epoch_seconds

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"

METRIC_COLUMNS = ["trip_duration_minutes", "pickup_hour", "pickup_day", "pickup_month",
                  "pickup_date", "avg_speed_mph", "tip_pct"]


def trip_metrics(clean: DataFrame) -> DataFrame:
    """Add the seven derived columns to every clean trip.

    * trip_duration_minutes: minute boundaries crossed (10:00:59 → 10:01:01 is 1).
    * avg_speed_mph: distance × 3600 / whole seconds, when seconds > 0.
    * tip_pct: tip / fare as a ratio, when fare > 0.
    Speed and tip ratio are rounded half away from zero to two places per row.
    """
    pickup, dropoff = F.col(PICKUP), F.col(DROPOFF)
    seconds = epoch_seconds(dropoff) - epoch_seconds(pickup)
    # Both ratios are computed on whole cents in long arithmetic: speed in
    # hundredths is distance_cents × 3600 / seconds, the tip ratio in
    # hundredths is tip_cents × 100 / fare_cents.
    speed = rounded_ratio(decimal_units("trip_distance") * F.lit(3600), seconds, 10, 2, "avg_speed_mph")
    fare_cents = decimal_units("fare_amount")
    tip = rounded_ratio(decimal_units("tip_amount") * F.lit(100), fare_cents, 10, 2, "tip_pct")
    return clean.withColumns({
        "trip_duration_minutes": (epoch_minutes(dropoff) - epoch_minutes(pickup)).cast("long"),
        "pickup_hour": F.hour(pickup).cast("int"),
        "pickup_day": F.dayofmonth(pickup).cast("int"),
        "pickup_month": F.month(pickup).cast("int"),
        "pickup_date": F.to_date(pickup),
        "avg_speed_mph": speed,
        "tip_pct": tip,
    })
