"""Enrich readings with their ``site`` from the roster, which has one row per ``sensor``."""

from pyspark.sql import DataFrame

from gaugeworks.operators.joins import lookup

UNASSIGNED = "unassigned"


def with_site(readings: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``site``, defaulting to ``unassigned`` for sensors with no site in the roster."""
    return lookup(readings, _get_site_lookup(roster), "sensor", how="left").fillna(
        {"site": UNASSIGNED}
    )


def with_known_site(readings: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``site``, dropping readings from sensors with no site in the roster."""
    return lookup(readings, _get_site_lookup(roster), "sensor")


def _get_site_lookup(roster: DataFrame) -> DataFrame:
    return roster.select("sensor", "site").dropna()
