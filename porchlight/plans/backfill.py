"""Backfill mortgage rates and school districts on stored sales when the lookup tables are updated."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    equal_null,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from porchlight.errors import ConfigurationError, MissingInputError
from porchlight.functions.columns import alias_columns, quoted
from porchlight.functions.geometry import Grid
from porchlight.operators.boundaries import edges
from porchlight.operators.cleaning import filter_category
from porchlight.operators.districts import label_districts
from porchlight.operators.frames import union_by_name
from porchlight.operators.quality import require_same_count
from porchlight.operators.rates import (
    RATE,
    RATE_DATES,
    attach_monthly_rate,
    monthly_means,
)
from porchlight.schema import COORDINATE_COLUMNS, SOLD, UNIFIED
from porchlight.scope import CALIFORNIA
from porchlight.sizing import materialize_lookup, materialize_with_metrics
from porchlight.sources.files import Location
from porchlight.sources.layered import LayeredTable, VersionLog
from porchlight.sources.output import OutputWriter, Tables
from porchlight.sources.tables import PARQUET

# About 25,000 cells, each 6 km across, so any subset is small enough to broadcast.
_GRID = Grid(CALIFORNIA, 1 / 16, 1 / 16)
_CELL_KEYS = ["_cell_row", "_cell_column"]
_FEATURE_COLUMNS = ("district_name", "district_type", "crs", "geometry_json")


@dataclass(frozen=True)
class EnrichedSales:
    """Enriched sales with one version per delivery. Each version's lookups and reports are stored under `deliveries`.

    A delivery rewrites only the sales in months whose rate changed and those near unified districts that
    were added, modified or removed. The result is equivalent to a full recompute.
    """

    folder: Location

    def create(
        self, sold: DataFrame, weekly_rates: DataFrame, districts: DataFrame
    ) -> None:
        """Enrich and store all sales as version 0. Keys are not unique, so `sale_no` is added as a surrogate key."""
        if self._versions.numbers():
            raise ConfigurationError(f"{self.folder.path} already holds enriched sales")
        writer, lookups = self._receive(0, weekly_rates, districts)
        enriched = _enrich_sales(sold, lookups).withColumn(
            "sale_no", monotonically_increasing_id()
        )
        table = LayeredTable(self.folder / "sales", ("sale_no",), enriched.schema)
        self._publish(0, table.changed(enriched), writer, sold.count())

    def deliver(self, weekly_rates: DataFrame, districts: DataFrame) -> Tables:
        """Replace both lookups. Return `changed_months`, `changed_features` and the reprocessed sale keys, `redone`."""
        manifest = self._note()
        table = LayeredTable.described_by(self.folder / "sales", manifest["sales"])
        version = manifest["number"] + 1
        writer, new_lookups = self._receive(version, weekly_rates, districts)
        old_lookups = writer.read_inputs(
            {
                name: (self._delivery(manifest["delivery"]) / name).path
                for name in new_lookups
            },
            PARQUET,
        )
        changes = {
            "changed_months": changed_months(
                old_lookups["rates"], new_lookups["rates"]
            ),
            "changed_features": changed_features(
                old_lookups["districts"], new_lookups["districts"]
            ),
        }
        reports = writer.write_all(reports=changes)
        features = materialize_lookup(reports["changed_features"].select("feature_pos"))
        cells = union_by_name(
            _covering_cells(lookups["districts"].join(features, "feature_pos"))
            for lookups in (old_lookups, new_lookups)
        )
        affected = _filter_affected_sales(
            table.read(), reports["changed_months"], cells.distinct()
        )
        affected, metrics = materialize_with_metrics(affected, rows=count("*"))
        self._publish(
            version,
            (
                table.changed(_enrich_sales(affected, new_lookups))
                if metrics["rows"]
                else table
            ),
            writer,
            manifest["rows"],
        )
        return {**reports, "redone": affected.select("sale_no")}

    def read(self, version: int | None = None) -> DataFrame:
        """Read the sales with `year_month`, rate and `district_name` as of `version` (the latest by default)."""
        manifest = self._note(before=None if version is None else version + 1)
        return LayeredTable.described_by(
            self.folder / "sales", manifest["sales"]
        ).read()

    def restatements(self, since: int) -> DataFrame:
        """Return all sales with `previous_rate` and `previous_district` from version `since`, and a `changed` flag."""
        previous = alias_columns(
            previous_rate=col(RATE), previous_district=col("district_name")
        )
        is_unchanged = equal_null("previous_rate", RATE) & equal_null(
            "previous_district", "district_name"
        )
        return (
            self.read()
            .join(self.read(since).select("sale_no", *previous), "sale_no")
            .withColumn("changed", ~is_unchanged)
        )

    @property
    def _versions(self) -> VersionLog:
        return VersionLog(self.folder / "versions")

    def _note(self, before: int | None = None) -> dict[str, Any]:
        if manifest := self._versions.latest(before):
            return manifest
        raise MissingInputError(f"no enriched sales at {self.folder.path}")

    def _delivery(self, name: str) -> Location:
        return self.folder / "deliveries" / name

    def _receive(
        self, version: int, weekly_rates: DataFrame, districts: DataFrame
    ) -> tuple[OutputWriter, Tables]:
        writer = OutputWriter(self._delivery(f"{version:09d}-{uuid.uuid4().hex}"))
        return writer, writer.write_all({"rates": weekly_rates, "districts": districts})

    def _publish(
        self,
        version: int,
        table: LayeredTable,
        writer: OutputWriter,
        expected_rows: int,
    ) -> None:
        require_same_count(
            "enriching the stored sales", expected_rows, table.read().count()
        )
        self._versions.publish(
            version,
            sales=table.description(),
            delivery=writer.folder.name,
            rows=expected_rows,
        )


def changed_months(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the months whose mean rate differs between two weekly series, with `previous_rate` and the new rate."""
    previous = monthly_means(old).select("year_month", col(RATE).alias("previous_rate"))
    joined = previous.join(
        monthly_means(new).select("year_month", RATE), "year_month", "full"
    )
    return joined.filter(~equal_null("previous_rate", RATE))


def changed_features(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two district layers by feature position, labeling each change `added`, `removed` or `altered`."""
    before, after = col("before"), col("after")
    joined = old.select("feature_pos", struct(*_FEATURE_COLUMNS).alias("before"))
    joined = joined.join(
        new.select("feature_pos", struct(*_FEATURE_COLUMNS).alias("after")),
        "feature_pos",
        "full",
    )
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("altered")
    )
    labels = (
        coalesce(after, before)[name].alias(name)
        for name in ("district_name", "district_type")
    )
    return joined.filter(~before.eqNullSafe(after)).select(
        "feature_pos", *labels, change_type.alias("change")
    )


def _enrich_sales(sales: DataFrame, lookups: Tables) -> DataFrame:
    with_rates = attach_monthly_rate(
        sales.drop("district_name"), lookups["rates"], RATE_DATES[SOLD]
    )
    return label_districts(with_rates, lookups["districts"], {"district_name": UNIFIED})


def _covering_cells(districts: DataFrame) -> DataFrame:
    """Return the grid cells that intersect the bounding boxes of unified districts."""
    bounds = alias_columns(
        south=F.min("south"),
        north=F.max("north"),
        west=F.min("west"),
        east=F.max("east"),
    )
    boxes = (
        edges(filter_category(districts, "district_type", UNIFIED))
        .groupBy("feature_pos", "polygon_no")
        .agg(*bounds)
    )
    grid_rows = boxes.withColumn(
        _CELL_KEYS[0], _GRID.each_row(col("south"), col("north"))
    )
    return grid_rows.select(
        _CELL_KEYS[0], _GRID.each_column(col("west"), col("east")).alias(_CELL_KEYS[1])
    )


def _filter_affected_sales(
    sales: DataFrame, months: DataFrame, cells: DataFrame
) -> DataFrame:
    latitude, longitude = map(col, COORDINATE_COLUMNS)
    has_coords = latitude.isNotNull() & longitude.isNotNull()
    with_cells = sales.withColumns(
        {
            _CELL_KEYS[0]: when(has_coords, _GRID.row(latitude)),
            _CELL_KEYS[1]: _GRID.column(longitude),
        }
    )
    # Safe to collect: there is at most one row per calendar month.
    rate_changed = col("year_month").isin([row.year_month for row in months.collect()])
    flagged = with_cells.join(
        broadcast(cells.withColumn("_near", lit(True))), _CELL_KEYS, "left"
    )
    return flagged.filter(rate_changed | col("_near")).select(
        *map(quoted, sales.columns)
    )
