"""A merge-on-read Parquet table whose upsert cost scales with the size of the change rather than the table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from vulnlake.errors import InputError
from vulnlake.operators.ranking import newest
from vulnlake.sources.folders import Folder

_SNAPSHOT = "snapshot"
_MERGED = "merged"
_CHANGES = "changes"


@dataclass(frozen=True)
class KeyedTable:
    """A table deduplicated by key. The row with the highest `order` values wins; ties go to the latest write.

    Each upsert appends a delta version containing only the changed rows, and reads merge the deltas
    with the latest snapshot. Once `max_changes` deltas accumulate, the next upsert compacts them.
    Compaction writes a new snapshot only when the deltas reach half the size of the current one.
    Upserts are idempotent, so an interrupted job can safely be rerun.
    """

    folder: Folder
    keys: Sequence[str]
    order: Sequence[str] = ()
    max_changes: int = 16

    def _layers(self) -> list[tuple[Folder, str]]:
        layers, is_superseded = [], False
        for version in self.folder.versions():
            layer_type = next(
                name
                for name in (_CHANGES, _MERGED, _SNAPSHOT)
                if (version / name).exists()
            )
            if layer_type == _SNAPSHOT:
                return [(version, layer_type), *reversed(layers)]
            if not is_superseded:
                layers.append((version, layer_type))
            is_superseded |= layer_type == _MERGED
        return []

    def _merged(self, layer_dfs: list[DataFrame]) -> DataFrame:
        if len(layer_dfs) == 1:
            return layer_dfs[0]
        indexed_dfs = (
            df.withColumn("_layer", lit(index)) for index, df in enumerate(layer_dfs)
        )
        return newest(
            reduce(DataFrame.unionByName, indexed_dfs),
            self.keys,
            [*self.order, "_layer"],
        ).drop("_layer")

    def upsert(self, df: DataFrame) -> None:
        """Upsert the rows of `df`, which must be unique by key."""
        layers = self._layers()
        if 0 < len(layers) <= self.max_changes:
            layer_type, layers_to_compact = _CHANGES, []
        else:
            sizes = [(layer_dir / name).size() for layer_dir, name in layers]
            layer_type, layers_to_compact = (
                (_MERGED, layers[1:])
                if 3 * sum(sizes[1:]) < sum(sizes)
                else (_SNAPSHOT, layers)
            )
        with self.folder.new_version() as version:
            version.write_table(
                layer_type,
                self._merged(
                    [
                        *(
                            layer_dir.read_table(name)
                            for layer_dir, name in layers_to_compact
                        ),
                        df,
                    ]
                ),
            )

    def read(self) -> DataFrame:
        layers = self._layers()
        if not layers:
            raise InputError(f"Nothing has been written to {self.folder.path} yet.")
        return self._merged([version.read_table(name) for version, name in layers])
