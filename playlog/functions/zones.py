"""Time zone names that local-time conversions may use."""

from __future__ import annotations

import re
import zoneinfo

from pyspark.sql import DataFrame, SparkSession

# IANA region names look like Area/Location (possibly Area/Sub/Location); UTC is accepted too.
_REGION = re.compile(r"^[A-Z][A-Za-z]+(/[A-Za-z0-9_+\-]+)+$")


def region_zone_names() -> list[str]:
    """Region-based IANA zone names of the local time zone database, plus 'UTC'.

    Offsets ('GMT+5:30'), abbreviations and unknown names are left out. The
    list has a few hundred names, so it is safe to broadcast.
    """
    names = {z for z in zoneinfo.available_timezones() if _REGION.match(z)}
    names.add("UTC")
    return sorted(names)


def zone_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(z,) for z in region_zone_names()], "zone string")
