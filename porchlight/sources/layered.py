"""Keyed merge-on-read tables stored as append-only Parquet layers.

Each write appends only the changed rows as a new layer, and the newest layer takes precedence for each key.
Once the layer count exceeds a threshold, the newest layers are compacted into one. An older layer is included
only when the combined size of the newer layers is at least its own. This keeps both write amplification and
the number of layers per read logarithmic in the table size.

Layers are uniquely named, immutable and never deleted here. A version is a list of layers, so earlier
versions remain readable and an interrupted job leaves only an unreferenced directory.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from porchlight.functions.columns import quoted, rank_by
from porchlight.sizing import materialize_lookup_with_metrics, source_bytes
from porchlight.sources.files import Location, escape_glob

_FEW_LAYERS = 4
_NUMBER, _REMOVED = "_layer", "_removed"


class Layer(NamedTuple):
    name: str
    number: int
    size: int


@dataclass(frozen=True)
class LayeredTable:
    """An immutable table snapshot with at most one row per non-null key. Changes return a new snapshot."""

    folder: Location
    keys: tuple[str, ...]
    schema: StructType
    layers: tuple[Layer, ...] = ()

    @classmethod
    def described_by(cls, folder: Location, metadata: dict[str, Any]) -> LayeredTable:
        layers = tuple(Layer(*layer) for layer in metadata["layers"])
        return cls(
            folder,
            tuple(metadata["keys"]),
            StructType.fromJson(metadata["schema"]),
            layers,
        )

    def description(self) -> dict[str, Any]:
        return {
            "keys": self.keys,
            "schema": self.schema.jsonValue(),
            "layers": self.layers,
        }

    def read(self) -> DataFrame:
        """Read all rows. Filters are pushed down to the base layer, which is not shuffled if the others are small."""
        df = self._scan(self.layers[:1])
        if len(self.layers) > 1:
            changes_df = self._scan(self.layers[1:])
            df = df.join(changes_df, list(self.keys), "left_anti").unionByName(
                self._newest(changes_df, since=1)
            )
        return self._present(df)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match `keys_df` on all the key columns it contains."""
        join_keys = [key for key in self.keys if key in keys_df.columns]
        if not self.layers:
            return self.read()
        lookup_df, bounds = materialize_lookup_with_metrics(
            keys_df.select(*join_keys).dropna().distinct(),
            low=F.min(join_keys[0]),
            high=F.max(join_keys[0]),
        )
        # Layers are sorted by key, so Parquet can skip row groups outside the requested key range.
        in_range_df = self._scan(self.layers).filter(
            col(join_keys[0]).between(bounds["low"], bounds["high"])
        )
        return self._present(
            self._newest(in_range_df.join(lookup_df, join_keys, "left_semi"))
        )

    def changed(
        self, upserts_df: DataFrame | None = None, removed: DataFrame | None = None
    ) -> LayeredTable:
        """Upsert `upserts_df` and delete the keys in `removed`. A key may appear at most once across both inputs."""
        changes_df = (
            self._scan(())
            if upserts_df is None
            else upserts_df.withColumn(_REMOVED, lit(False))
        )
        if removed is not None:
            tombstones_df = removed.select(*self.keys, lit(True).alias(_REMOVED))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        updated_table = self._on_top_of(len(self.layers), changes_df)
        sizes = [layer.size for layer in updated_table.layers]
        compactable_indices = [
            index
            for index, size in enumerate(sizes[:-1])
            if size <= sum(sizes[index + 1 :])
        ]
        return (
            updated_table.compacted(compactable_indices[0])
            if compactable_indices and len(sizes) > _FEW_LAYERS
            else updated_table
        )

    def compacted(self, retain_count: int = 0) -> LayeredTable:
        """Return an equivalent snapshot with all but the oldest `retain_count` layers compacted into one."""
        merged_df = self._newest(
            self._scan(self.layers[retain_count:]).repartitionByRange(*self.keys)
        )
        return self._on_top_of(
            retain_count,
            merged_df if retain_count else merged_df.filter(~col(_REMOVED)),
        )

    def _on_top_of(self, retain_count: int, df: DataFrame) -> LayeredTable:
        number = self.layers[-1].number + 1 if self.layers else 0
        layer = Layer(f"layer-{number:09d}-{uuid.uuid4().hex}", number, 0)
        df = df.select(
            *map(quoted, self.schema.names), _REMOVED, lit(number).alias(_NUMBER)
        )
        df.sortWithinPartitions(*self.keys).write.parquet(
            (self.folder / layer.name).path
        )
        return replace(
            self,
            layers=(
                *self.layers[:retain_count],
                layer._replace(size=source_bytes(self._scan((layer,)))),
            ),
        )

    def _scan(self, layers: tuple[Layer, ...]) -> DataFrame:
        storage_schema = StructType(
            [*self.schema, *StructType.fromDDL(f"{_REMOVED} boolean, {_NUMBER} int")]
        )
        paths = (escape_glob((self.folder / layer.name).path) for layer in layers)
        return self.folder.spark.read.schema(storage_schema).parquet(*paths)

    def _newest(self, df: DataFrame, since: int = 0) -> DataFrame:
        """Return the latest row per key. `df` must come from the layers at index `since` and later."""
        if len(self.layers) == since + 1:
            return df
        return (
            df.withColumn("_age", rank_by(desc(_NUMBER), within=self.keys))
            .filter("_age = 1")
            .drop("_age")
        )

    def _present(self, df: DataFrame) -> DataFrame:
        return df.filter(~col(_REMOVED)).select(*map(quoted, self.schema.names))


@dataclass(frozen=True)
class VersionLog:
    """A log of numbered JSON entries, each committed atomically. If two writers commit the same version, one fails."""

    folder: Location

    def numbers(self) -> list[int]:
        return [
            int(entry.name) for entry in self.folder.children() if entry.name.isdigit()
        ]

    def latest(self, before: int | None = None) -> dict[str, Any] | None:
        """Return the latest log entry, including its `number`, optionally limited to versions below `before`."""
        versions = [
            number for number in self.numbers() if before is None or number < before
        ]
        return json.loads(self._note(versions[-1]).read_note()) if versions else None

    def publish(self, number: int, **content: object) -> None:
        temp_file = self.folder / f"_draft-{uuid.uuid4().hex}"
        temp_file.write_note(json.dumps({"number": number, **content}))
        temp_file.move_to(self._note(number))

    def _note(self, number: int) -> Location:
        return self.folder / f"{number:09d}"


@dataclass(frozen=True)
class VersionedTable:
    """The version history of a `LayeredTable` stored in a directory."""

    folder: Location
    key: str = "listing_key"

    def read(self) -> DataFrame | None:
        """Read the latest committed version, or return None if there is none."""
        return table.read() if (table := self._version()) else None

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame | None:
        """Look up rows by key in the latest version, optionally limited to versions below `before`."""
        return table.lookup(keys_df) if (table := self._version(before)) else None

    def write(self, df: DataFrame, number: int | None = None) -> None:
        """Upsert `df` (one row per key) as the next version. No-op if it is already committed, as on a replay."""
        committed_versions = self._versions.numbers()
        number = max(committed_versions, default=-1) + 1 if number is None else number
        if number not in committed_versions:
            table = self._version(number) or LayeredTable(
                self.folder, (self.key,), df.schema
            )
            self._versions.publish(number, table=table.changed(df).description())

    def superseded(self) -> list[Location]:
        """List the layers a retention job can delete: those not needed to read or replay the latest version."""
        if not (committed_versions := self._versions.numbers()):
            return []
        live_layer_names = {
            layer.name
            for before in (committed_versions[-1], None)
            if (table := self._version(before))
            for layer in table.layers
        }
        return [
            layer
            for layer in self.folder.glob("layer-*")
            if layer.name not in live_layer_names and layer.name < max(live_layer_names)
        ]

    @property
    def _versions(self) -> VersionLog:
        return VersionLog(self.folder / "versions")

    def _version(self, before: int | None = None) -> LayeredTable | None:
        entry = self._versions.latest(before)
        return entry and LayeredTable.described_by(self.folder, entry["table"])
