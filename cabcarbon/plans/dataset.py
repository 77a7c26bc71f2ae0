"""Lazy query plans that build analysis-ready trips from a directory of input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.frames import union_all
from cabcarbon.operators.cleaning import clean_trips, build_cleaning_rules
from cabcarbon.operators.conform import standardize
from cabcarbon.operators.factors import normalize_vehicles
from cabcarbon.operators.facts import filter_pickup_window, with_co2
from cabcarbon.period import DEFAULT_PERIOD, Period
from cabcarbon.schema import SERVICES, SOURCE_MONTH, Service
from cabcarbon.sources.tables import read_table


def valid_trips(trips: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Return the standardized trips that pass cleaning and were picked up within the period."""
    return filter_pickup_window(
        clean_trips(trips, build_cleaning_rules(period=period)), period
    )


@dataclass(frozen=True)
class TripDataset:
    """Lazy access to the tables in ``data_dir``. Nothing is written; unused columns are pruned."""

    spark: SparkSession
    data_dir: str
    period: Period = DEFAULT_PERIOD

    def raw(self, service: Service) -> DataFrame:
        """Read all raw rows of one service with its source column names."""
        return read_table(self.spark, self.data_dir, f"{service.colour}_trips")

    def clean_tables(self) -> dict[Service, DataFrame]:
        """Return the :meth:`raw` rows that pass cleaning, keyed by service."""
        return {
            s: clean_trips(
                self.raw(s), build_cleaning_rules(s.pickup, s.dropoff, self.period)
            )
            for s in SERVICES
        }

    def reissues(self) -> DataFrame:
        """Read the rows of all republished yellow taxi files."""
        return read_table(self.spark, self.data_dir, "yellow_reissues")

    def vehicles(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "vehicle_emissions")

    def zones(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "taxi_zones")

    def rates(self) -> DataFrame:
        """Return per-vehicle emission rates, which the join averages into a factor per service."""
        return normalize_vehicles(self.vehicles())

    def all_rows(self) -> DataFrame:
        """Union the raw rows of both services with standardized column names."""
        return union_all(standardize(self.raw(s), s, SOURCE_MONTH) for s in SERVICES)

    def trips(self) -> DataFrame:
        """Return the valid trips of both services with all trip columns."""
        return valid_trips(self.all_rows(), self.period)

    def rated_trips(self) -> DataFrame:
        """Return valid trips with emission factor and ``trip_co2_kgs`` (null if no distance)."""
        return with_co2(self.trips(), self.rates())

    def measured_trips(self) -> DataFrame:
        """Return the rated trips that have a non-null distance, and therefore a CO2 value."""
        return self.rated_trips().where("trip_distance IS NOT NULL")
