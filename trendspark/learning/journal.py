"""Checkpoints of completed training steps, persisted to shared storage so that a restarted run can skip them."""

from __future__ import annotations

import hashlib
import json
import zlib
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64

from trendspark.learning.classifiers import BoostSettings
from trendspark.learning.preparation import Preprocessor
from trendspark.learning.styles import ThumbnailStyles
from trendspark.learning.trees import Node, TreeEnsemble
from trendspark.sources.locations import Location


@dataclass(frozen=True)
class FitCheckpointStore:
    """Stores each fitted artifact in one small, atomically written file. Nothing is persisted without a ``folder``.

    Folder names include a hash of everything the artifacts depend on, so runs with different data or features can
    share a location without loading each other's checkpoints.
    """

    folder: Location | None = None

    @classmethod
    def open(cls, path: str | None, df: DataFrame) -> FitCheckpointStore:
        """Open the store under ``path``, keyed by a fingerprint of ``df`` that ignores row order and partitioning."""
        if path is None:
            return cls()
        # xxhash64 skips nulls, so add null flags to distinguish rows that hold the same value in different columns.
        row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
        row_count, checksum = df.agg(
            count("*"), F.sum(row_hash.cast("decimal(20)"))
        ).first()
        return cls(Location(df.sparkSession, path)).section(
            "rows", df.dtypes, row_count, checksum
        )

    def section(self, name: str, *dependencies: object) -> FitCheckpointStore:
        """Return a nested store keyed by ``name`` and any additional ``dependencies``."""
        digest = hashlib.sha256(repr(dependencies).encode()).hexdigest()[:16]
        return FitCheckpointStore(
            self.folder and self.folder / (f"{name}-{digest}" if dependencies else name)
        )

    def styles(self, fit: Callable[[], ThumbnailStyles]) -> ThumbnailStyles:
        """Load the checkpointed thumbnail styles, or call ``fit`` and checkpoint the result."""
        return ThumbnailStyles.from_dict(
            self._read("styles") or self._write("styles", asdict(fit()))
        )

    def preparation(self, fit: Callable[[], Preprocessor]) -> Preprocessor:
        """Load or fit the preprocessor, so checkpointed trees always get the exact features they were trained on."""
        return Preprocessor.from_dict(
            self._read("preparation") or self._write("preparation", asdict(fit()))
        )

    def has_trees(self, settings: BoostSettings) -> bool:
        return bool(self._models_for(settings))

    def trees(
        self, settings: BoostSettings, fit: Callable[[], TreeEnsemble]
    ) -> TreeEnsemble:
        """Load or fit the ensemble. A checkpoint with more trees is truncated, as the requested model is its prefix."""
        if artifact := next(
            filter(None, map(self._read, self._models_for(settings))), None
        ):
            return TreeEnsemble(
                tuple(map(Node._make, artifact["nodes"])), artifact["width"]
            ).first(settings.trees)
        ensemble = fit()
        self._write(
            f"{_model_prefix(settings)}{settings.trees}",
            {"nodes": ensemble.nodes, "width": ensemble.width},
        )
        return ensemble

    def _models_for(self, settings: BoostSettings) -> list[str]:
        prefix = _model_prefix(settings)
        suffixes = (
            [name.removeprefix(prefix) for name in self.folder.names()]
            if self.folder
            else []
        )
        return [
            prefix + suffix
            for suffix in suffixes
            if suffix.isdigit() and int(suffix) >= settings.trees
        ]

    def _read(self, name: str) -> dict | None:
        if self.folder is None or not (self.folder / name).exists():
            return None
        return json.loads(zlib.decompress((self.folder / name).read()))

    def _write(self, name: str, artifact: dict) -> dict:
        if self.folder:
            (self.folder / name).create(
                zlib.compress(json.dumps(artifact).encode(), level=1)
            )
        return artifact


def _model_prefix(settings: BoostSettings) -> str:
    return f"depth-{settings.max_depth}-rate-{settings.learning_rate!r}-leaf-{settings.min_leaf_rows}-trees-"
