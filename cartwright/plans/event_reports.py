"""Named reports on shop events, each a function of ``(spark, data_dir)`` returning a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwright.operators import audience, visits
from cartwright.sources.loading import read_table
from cartwright.sources.scratch import new_folder
from cartwright.tables import EVENTS


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of every user, with their length and purchases."""
    return visits.user_sessions(read_table(spark, data_dir, EVENTS))


def peak_concurrent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most users on the shop at one moment of every hour."""
    return visits.peak_concurrent_visits(user_sessions(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many product views lead to a click and then to a purchase within a day."""
    return visits.purchase_funnel(read_table(spark, data_dir, EVENTS))


def trailing_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of each day's users; return daily, weekly and monthly active users read from them."""
    path = f"{new_folder(spark, 'daily-users')}/daily_users"
    audience.store_daily_users(read_table(spark, data_dir, EVENTS), path)
    return audience.trailing_active_users(spark, path)


def event_props_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which properties events carry, how often they are filled and with which types."""
    return audience.event_props_profile(read_table(spark, data_dir, EVENTS))
