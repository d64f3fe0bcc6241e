"""The chain from landing tables to current records, built lazily.

`Prepared` wires staging, payload parsing, cleaning, release selection,
stop IDs and stop areas together.  Each attribute is a DataFrame plan;
nothing runs until a job asks for a result.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from patrolstar.operators.releases import current_deliveries, delivery_status
from patrolstar.plans import clean, current
from patrolstar.sources.landing import Landing
from patrolstar.sources.payloads import bad_pages, parse_crime_payloads, parse_stop_payloads
from patrolstar.sources.staging import stage_crime_feed, stage_stop_feed


class Prepared:
    """Lazily built intermediate tables of one landing zone."""

    def __init__(self, landing: Landing, max_m: float = 250.0):
        self.landing = landing
        self.max_m = max_m

    @cached_property
    def staged_crime(self) -> DataFrame:
        return stage_crime_feed(self.landing.crime_records, self.landing.deliveries)

    @cached_property
    def staged_stops(self) -> DataFrame:
        return stage_stop_feed(self.landing.stop_records, self.landing.deliveries)

    @cached_property
    def api_crime(self) -> DataFrame:
        return parse_crime_payloads(self.landing.feed_payloads, self.landing.deliveries)

    @cached_property
    def api_stops(self) -> DataFrame:
        return parse_stop_payloads(self.landing.feed_payloads, self.landing.deliveries)

    @cached_property
    def bad_pages(self) -> DataFrame:
        return bad_pages(self.landing.feed_payloads, self.landing.deliveries)

    @cached_property
    def clean_crime(self) -> DataFrame:
        return clean.clean_crime(self.staged_crime, self.api_crime)

    @cached_property
    def clean_stops(self) -> DataFrame:
        return clean.clean_stops(self.staged_stops, self.api_stops)

    @cached_property
    def quarantine(self) -> DataFrame:
        return clean.quarantine_rejects(self.clean_crime, self.clean_stops, self.bad_pages)

    @cached_property
    def current(self) -> DataFrame:
        return current_deliveries(self.landing.deliveries)

    @cached_property
    def status(self) -> DataFrame:
        return delivery_status(self.landing.deliveries)

    @cached_property
    def latest_crimes(self) -> DataFrame:
        return current.latest_crime_release(self.clean_crime, self.current)

    @cached_property
    def current_stops(self) -> DataFrame:
        return current.assign_stop_ids(self.clean_stops, self.current)

    @cached_property
    def points(self) -> DataFrame:
        return current.crime_points(self.latest_crimes)

    @cached_property
    def stop_areas(self) -> DataFrame:
        return current.stop_areas(self.current_stops, self.points, self.max_m)
