"""A store of trips ordered by where they start, so that a search on the map reads few row groups.

Latitude and longitude are cut into cells whose numbers interleave the bits of both.
Trips sorted by that number lie near each other in the files if they start near
each other, and Parquet skips row groups whose coordinates do not reach the area.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.sources.sinks import partition_path, read_processed

#: Bits of each coordinate, and the masks that spread them to every second bit.
BITS = 31
SPREAD = {16: 0x0000FFFF0000FFFF, 8: 0x00FF00FF00FF00FF, 4: 0x0F0F0F0F0F0F0F0F, 2: 0x3333333333333333, 1: 0x5555555555555555}


def place_number(lat: Column, lng: Column) -> Column:
    """The number of a point's cell along a curve that stays near where it is; NULL without a coordinate."""
    def spread(share: Column) -> Column:
        bits = F.greatest(F.lit(0), F.least(F.lit((1 << BITS) - 1), F.floor(share * (1 << BITS)))).cast("long")
        for step, mask in SPREAD.items():
            bits = bits.bitwiseOR(F.shiftleft(bits, step)).bitwiseAND(F.lit(mask))
        return bits

    number = spread((lat + 90) / 180).bitwiseOR(F.shiftleft(spread((lng + 180) / 360), 1))
    return F.when(lat.isNotNull() & lng.isNotNull(), number)


def sink_by_place(trips: DataFrame, root: str, month: str, file_rows: int = 4_000_000) -> str:
    """Replace one month of the store; trips that start at one place are ordered and split by time."""
    path = partition_path(root, month)
    order = [place_number(F.col("start_lat"), F.col("start_lng")), F.col("started_at")]
    (trips.drop("data_month").repartitionByRange(*order).sortWithinPartitions(*order)
     .write.option("maxRecordsPerFile", file_rows).mode("overwrite").parquet(path))
    return path


def trips_in_area(spark: SparkSession, root: str, south: float, north: float, west: float, east: float,
                  month: str | None = None) -> DataFrame:
    """Stored trips that start within the given latitudes and longitudes, bounds included."""
    return read_processed(spark, root, month).filter(
        F.col("start_lat").between(south, north) & F.col("start_lng").between(west, east))
