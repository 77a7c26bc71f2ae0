"""Estimate empty (deadhead) miles between fares by matching available cabs to later fares.

Trips have no vehicle ID, so matches are inferred greedily. Each fare, in time order, is assigned
the cab that most recently became available in its zone. Unmatched fares are then assigned the
nearest unmatched cab that can arrive in time. All matches respect :class:`RepositioningLimits`.

Matching operates on *cells*: counts of the cabs or fares in one zone and minute. The number of
cells scales with zones and date range, not trip volume, and candidate pairs are never materialized.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cabcarbon.frames import can_broadcast
from cabcarbon.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    from_micros,
    pickup_year,
    to_seconds,
)
from cabcarbon.operators.series import totals
from cabcarbon.operators.zones import filter_known_routes
from cabcarbon.schema import ROUTE_COLUMNS
from cabcarbon.session import checkpoint, checkpoint_and_count, share, ship_package

# A cell groups the cabs or the fares of one service, duty period, zone and time slot.
CELL_KEYS = ("slot", "zone", "duty", "taxi_type", "is_cab")
SLOT_SECONDS = SECONDS_PER_MINUTE

# Shifts change at 05:00 and 17:00; all fares of a shift start between two consecutive changes.
_SHIFT_START_SECONDS = 5 * SECONDS_PER_HOUR
_SHIFT_LENGTH_SECONDS = 12 * SECONDS_PER_HOUR
_SHIFTS_PER_BATCH = 8
_GROUP_KEYS = ("duties", "taxi_type")


@dataclass(frozen=True)
class RepositioningLimits:
    """Constraints on how a cab can reposition between two fares.

    Attributes:
        max_minutes: maximum time from a drop-off to the next pickup.
        max_miles: maximum distance to the next pickup.
        max_mph: maximum speed while repositioning.
    """

    max_minutes: float = 60
    max_miles: float = 4
    max_mph: float = 25

    def reach(self, n_slots: np.ndarray | int) -> np.ndarray:
        """Return the maximum miles a cab can drive in ``n_slots`` time slots."""
        return np.minimum(
            n_slots * SLOT_SECONDS / SECONDS_PER_HOUR * self.max_mph, self.max_miles
        )


def pickup_duty_period() -> Column:
    """Return the index of the 12-hour ``duty`` period in which a trip starts."""
    elapsed_seconds = to_seconds(F.col("pickup_ts")) - _SHIFT_START_SECONDS
    return F.call_function("div", elapsed_seconds, F.lit(_SHIFT_LENGTH_SECONDS)).alias(
        "duty"
    )


def build_trip_events(trips: DataFrame, *extra_cols: str) -> DataFrame:
    """Emit a pickup (fare) and a drop-off (cab) event per trip, keyed by :data:`CELL_KEYS`.

    Pickup times are rounded down and drop-off times up, so the actual gap between a drop-off and
    a later pickup always exceeds the gap between their slots.
    """
    return (
        trips.withColumns(
            {
                "start": to_seconds(F.col("pickup_ts")),
                "stop": to_seconds(F.col("dropoff_ts")),
            }
        )
        .withColumn("duty", pickup_duty_period())
        .selectExpr(
            *extra_cols,
            "taxi_type",
            "duty",
            "stack(2, false, start, pulocationid, true, stop, dolocationid) AS (is_cab, at, zone)",
        )
        .where("at IS NOT NULL AND zone IS NOT NULL")
        .selectExpr("* EXCEPT (at)", f"at div {SLOT_SECONDS} + int(is_cab) AS slot")
    )


def match_empty_legs(
    trips: DataFrame, limits: RepositioningLimits = RepositioningLimits()
) -> DataFrame:
    """Infer legs between measured trips, where ``n`` cabs each drive ``empty_miles`` to a fare.

    ``cab`` and ``fare`` hold each endpoint's slot and zone, and the ``first`` of the ``n``
    consecutive positions in that cell. The distance is the typical trip distance between the two
    zones; zone pairs with no recorded trip are treated as unreachable. Within a zone, it is the
    zone's typical trip distance, capped at what the cab can drive in the available time.
    """
    routes, n_routes = checkpoint_and_count(_estimate_route_distances(trips, limits))
    cells = (
        build_trip_events(trips)
        .groupBy(*CELL_KEYS)
        .agg(F.expr("count(*) AS n"))
        .withColumn("duties", F.expr(f"duty div {_SHIFTS_PER_BATCH}"))
    )
    endpoint_ddl = ", ".join(
        f"{side}_{name} long" for side in ("cab", "fare") for name in _TripMatcher.END
    )
    schema = f"taxi_type string, duty long, n long, empty_miles double, {endpoint_ddl}"

    if can_broadcast(n_routes):
        distances = share(
            trips.sparkSession, _DistanceLookup(routes.toArrow().to_pandas())
        )

        def match_group(cells_pdf: pd.DataFrame) -> pd.DataFrame:
            return _TripMatcher(cells_pdf, distances.value, limits).legs()

        legs = cells.groupBy(*_GROUP_KEYS).applyInPandas(match_group, schema)
    else:
        ship_package(trips.sparkSession)
        cells = checkpoint(cells)

        def match_cogroup(
            cells_pdf: pd.DataFrame, routes_pdf: pd.DataFrame
        ) -> pd.DataFrame:
            return _TripMatcher(cells_pdf, _DistanceLookup(routes_pdf), limits).legs()

        cogrouped = cells.groupBy(*_GROUP_KEYS).cogroup(_routes_by_group(cells, routes))
        legs = cogrouped.applyInPandas(match_cogroup, schema)
    return legs.selectExpr(
        "taxi_type",
        "duty",
        "n",
        "struct(cab_slot AS slot, cab_zone AS zone, cab_first AS first) AS cab",
        "struct(fare_slot AS slot, fare_zone AS zone, fare_first AS first) AS fare",
        "empty_miles",
    )


def _estimate_route_distances(
    trips: DataFrame, limits: RepositioningLimits
) -> DataFrame:
    """Compute the geometric mean trip distance for each undirected zone pair ``a <= b``."""
    return (
        filter_known_routes(trips)
        .groupBy(
            F.least(*ROUTE_COLUMNS).alias("a"), F.greatest(*ROUTE_COLUMNS).alias("b")
        )
        .agg(F.expr("round(exp(avg(ln(trip_distance))), 6) AS miles"))
        .where((F.col("a") == F.col("b")) | (F.col("miles") <= limits.max_miles))
    )


def _routes_by_group(cells: DataFrame, routes: DataFrame) -> GroupedData:
    """For each group of cells, select the routes with both endpoints among the group's zones."""
    keys = [f"of_{name}" for name in _GROUP_KEYS]
    zones = cells.select(*_GROUP_KEYS, "zone").distinct()
    candidate_routes = zones.toDF(*keys, "a").join(routes, "a")
    return candidate_routes.join(zones.toDF(*keys, "b"), [*keys, "b"], "semi").groupBy(
        *keys
    )


class _DistanceLookup:
    """Route distances in miles, keyed by the indices of both endpoints in ``zones``."""

    def __init__(self, routes: pd.DataFrame) -> None:
        self.zones = pd.Index(np.union1d(routes.a, routes.b))
        a = self.zones.get_indexer(routes.a)
        b = self.zones.get_indexer(routes.b)
        # Append a sentinel larger than every key so that searchsorted always stays in bounds.
        route_keys = np.concatenate(
            [(a << 32) + b, (b << 32) + a, [len(self.zones) << 32]]
        )
        order = np.argsort(route_keys)
        self._cells = route_keys[order]
        self._miles = np.concatenate([routes.miles, routes.miles, [np.inf]])[order]

    def between(self, from_idx: np.ndarray | int, to_idx: np.ndarray) -> np.ndarray:
        """Look up distances, returning infinity for an unknown route or zone (index -1)."""
        route_keys = (from_idx << 32) + to_idx
        positions = self._cells.searchsorted(route_keys)
        return np.where(
            self._cells[positions] == route_keys, self._miles[positions], np.inf
        )


class _TripMatcher:
    """Matches cab cells to fare cells for one service and one batch of duty periods."""

    END = ("slot", "zone", "first")

    def __init__(
        self,
        cells: pd.DataFrame,
        distances: _DistanceLookup,
        limits: RepositioningLimits,
    ) -> None:
        self._service = cells.taxi_type.iat[0]
        self._miles = distances.between
        columns = [
            cells[name].to_numpy() for name in ("duty", "slot", "is_cab", "zone", "n")
        ]
        duty, slot, is_cab, zone, _ = columns
        order = np.lexsort([zone, ~is_cab, slot, duty])
        self._duty, self._slot, self._is_cab, self._zone, self._n = (
            c[order] for c in columns
        )
        self._place, self._left = (
            distances.zones.get_indexer(self._zone),
            self._n.copy(),
        )

        self._reach = limits.reach
        # Maximum wait in slots. Rounding can understate the actual wait by up to two slots.
        self._patience = limits.max_minutes * SECONDS_PER_MINUTE / SLOT_SECONDS - 2
        # Offset duty periods by more than the maximum wait so that no match spans two of them.
        self._time = (self._duty << 32) + self._slot

    def legs(self) -> pd.DataFrame:
        matches = np.array([*self._within_zones(), *self._between_zones()]).reshape(
            -1, 6
        )
        cab, fare, cab_offset, fare_offset, n_matched = (
            matches[:, :5].astype(np.int64).T
        )
        legs = {"taxi_type": self._service, "duty": self._duty[cab], "n": n_matched}
        for side, cells, offset in (
            ("cab", cab, cab_offset),
            ("fare", fare, fare_offset),
        ):
            values = self._slot[cells], self._zone[cells], offset
            legs |= {f"{side}_{name}": value for name, value in zip(self.END, values)}
        return pd.DataFrame(legs | {"empty_miles": matches[:, 5]})

    def _within_zones(self) -> Iterator[tuple]:
        cabs_by_zone = defaultdict(list)
        times = self._time.tolist()
        intrazone_miles = self._miles(self._place, self._place)
        for cell, (zone, is_cab) in enumerate(
            zip(self._zone.tolist(), self._is_cab.tolist())
        ):
            cabs = cabs_by_zone[zone]
            if is_cab:
                cabs.append(cell)
                continue
            while (
                self._left[cell]
                and cabs
                and times[cell] - times[cabs[-1]] <= self._patience
            ):
                wait_slots = times[cell] - times[cabs[-1]]
                typical_miles = intrazone_miles[cell]
                miles = (
                    min(typical_miles, self._reach(wait_slots))
                    if typical_miles < np.inf
                    else 0
                )
                yield self._link(cabs[-1], cell, miles)
                if not self._left[cabs[-1]]:
                    cabs.pop()

    def _between_zones(self) -> Iterator[tuple]:
        cabs = np.flatnonzero((self._left > 0) & self._is_cab)
        fares = np.flatnonzero((self._left > 0) & ~self._is_cab)
        starts = np.searchsorted(self._time[cabs], self._time[fares] - self._patience)
        stops = np.searchsorted(self._time[cabs], self._time[fares], "right")
        for fare, start, stop in zip(fares, starts, stops):
            candidates = cabs[start:stop][::-1]
            miles = self._miles(self._place[fare], self._place[candidates])
            max_miles = self._reach(self._time[fare] - self._time[candidates])
            miles[(miles > max_miles) | (self._left[candidates] == 0)] = np.inf
            while (
                start < stop
                and self._left[fare]
                and miles[nearest := miles.argmin()] < np.inf
            ):
                yield self._link(candidates[nearest], fare, miles[nearest])
                miles[nearest] = np.inf

    def _link(self, cab: int, fare: int, miles: float) -> tuple:
        n_matched = min(self._left[cab], self._left[fare])
        offsets = [self._n[cell] - self._left[cell] for cell in (cab, fare)]
        self._left[cab] -= n_matched
        self._left[fare] -= n_matched
        return cab, fare, *offsets, n_matched, miles


def empty_mile_co2(trips: DataFrame, legs: DataFrame) -> DataFrame:
    """Summarize trips, shifts, and occupied and empty miles and CO2 per service and year.

    Every trip either follows an empty leg or starts a shift.
    """
    fare_start = from_micros(F.col("fare.slot") * (SLOT_SECONDS * 1_000_000))
    leg_totals = legs.groupBy("taxi_type", F.year(fare_start).alias("pickup_year")).agg(
        F.expr("sum(n) AS n_empty_legs"), F.expr("sum(n * empty_miles) AS empty_miles")
    )
    return (
        totals(trips, "taxi_type", pickup_year())
        .join(leg_totals, ["taxi_type", "pickup_year"], "left")
        .fillna(0)
        .selectExpr(
            "taxi_type",
            "pickup_year",
            "n_trips",
            "n_trips - n_empty_legs AS n_shifts",
            "n_empty_legs",
            "total_miles AS fare_miles",
            "empty_miles",
            "total_co2_kg AS fare_co2_kg",
            "total_co2_kg / total_miles * empty_miles AS empty_co2_kg",
            "empty_miles / (total_miles + empty_miles) AS empty_share",
        )
    )
