"""Model persistence. A model is stored as a single-row table, so all its artifacts are published atomically."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import SparkSession

from trendspark.errors import MissingInputError, ModelStoreError
from trendspark.functions.literals import create_literal_df
from trendspark.learning.model import TrendModel
from trendspark.learning.preparation import Preprocessor
from trendspark.learning.projection import Projection
from trendspark.learning.scaling import FEATURES_TYPE
from trendspark.learning.styles import Clusters, ThumbnailStyles
from trendspark.learning.trees import NODES_TYPE, Node, TreeEnsemble
from trendspark.sources.stored import StoredTable
from trendspark.sources.tables import open_table

# The schema of a stored model. The ``manifest`` records each other column's size, plus the feature and tree counts.
ARTIFACT_TYPES = {
    "model_name": "string",
    "pca_mean": "array<double>",
    "pca_axes": "array<array<double>>",
    "centres": "array<array<double>>",
    "features": FEATURES_TYPE,
    "nodes": NODES_TYPE,
    "vocabularies": "array<struct<`column` string, entries array<string>, `default` string>>",
    "title_projection": "struct<mean array<double>, axes array<array<double>>>",
    "input_names": "array<string>",
    "encoder_names": "array<string>",
    "manifest": "struct<sizes map<string, bigint>, inputs int, trees int>",
}
_STYLE_ARTIFACTS = ("pca_mean", "pca_axes", "centres")
# A deployed ``serving_model`` has exactly these columns. This is the only schema that needs no manifest.
_DEPLOYED_ARTIFACTS = ("model_name", *_STYLE_ARTIFACTS, "features", "nodes")


def build_style_artifacts(
    projection: Projection | None = None, clusters: Clusters | None = None
) -> dict:
    """Return the thumbnail PCA projection and cluster centres, keyed by their column names in a stored model."""
    artifacts = (
        {"pca_mean": projection.mean, "pca_axes": projection.axes} if projection else {}
    )
    return artifacts | ({"centres": clusters.centres} if clusters else {})


def save_artifacts(spark: SparkSession, artifacts: Mapping, path: str) -> None:
    """Write some or all of the artifacts in :data:`ARTIFACT_TYPES` in a single commit."""
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in ARTIFACT_TYPES.items()
        if name in artifacts
    )
    StoredTable(spark, path).replace(create_literal_df(spark, [artifacts], schema))


def save_model(spark: SparkSession, model: TrendModel, path: str) -> None:
    """Save the trees with the fitted preprocessor, the feature order and the defaults."""
    preprocessor = model.preparation
    styles = model.styles
    artifacts = {
        "model_name": model.name,
        "features": list(map(asdict, preprocessor.scaling.features)),
        "nodes": [node._asdict() for node in model.trees.nodes],
        "vocabularies": list(map(asdict, preprocessor.vocabularies)),
        "title_projection": (
            asdict(preprocessor.title_projection)
            if preprocessor.title_projection
            else None
        ),
        "input_names": preprocessor.input_names,
        "encoder_names": model.encoder_names,
    }
    artifacts |= (
        build_style_artifacts(styles.projection, styles.clusters) if styles else {}
    )
    sizes = {
        name: _count_non_null_values(artifact) for name, artifact in artifacts.items()
    }
    manifest = {
        "sizes": sizes,
        "inputs": model.trees.width,
        "trees": len(model.trees.tree_ids),
    }
    save_artifacts(spark, artifacts | {"manifest": manifest}, path)


def load_artifacts(spark: SparkSession, path: str) -> dict:
    """Load the artifacts stored at ``path``, keyed by their names in :data:`ARTIFACT_TYPES`."""
    try:
        rows = open_table(spark, path).take(2)
    except MissingInputError as error:
        raise ModelStoreError(f"No model is stored at {path}") from error
    if len(rows) != 1:
        raise ModelStoreError(f"{path} must hold exactly one model")
    return rows[0].asDict(recursive=True)


def load_styles(spark: SparkSession, path: str) -> ThumbnailStyles:
    """Load the thumbnail PCA projection and clusters from a stored model or a thumbnail study."""
    return _restore_styles(load_artifacts(spark, path), path)


def load_model(spark: SparkSession, path: str) -> TrendModel:
    """Load a self-contained model from ``path``. Raises :class:`ModelStoreError` if it is missing or incomplete."""
    artifacts = load_artifacts(spark, path)
    manifest = artifacts.get("manifest")
    _require_artifacts(
        artifacts,
        (
            _DEPLOYED_ARTIFACTS
            if artifacts.keys() == set(_DEPLOYED_ARTIFACTS)
            else ("manifest",)
        ),
        path,
    )
    sizes = manifest["sizes"] if manifest else {}
    if incomplete := [
        name
        for name, size in sizes.items()
        if name not in artifacts or _count_non_null_values(artifacts[name]) != size
    ]:
        raise ModelStoreError(
            f"The model at {path} lacks all or part of {', '.join(sorted(incomplete))}"
        )
    styles = (
        _restore_styles(artifacts, path)
        if artifacts.keys() & _STYLE_ARTIFACTS
        else None
    )
    preprocessor = _restore_preprocessor(artifacts, styles, path)
    trees = TreeEnsemble(
        tuple(Node(**node) for node in artifacts["nodes"]),
        len(preprocessor.input_names),
    )
    feature_count, tree_count = (
        (manifest["inputs"], manifest["trees"])
        if manifest
        else (trees.width, len(trees.tree_ids))
    )
    if (trees.width, trees.tree_ids) != (feature_count, list(range(tree_count))):
        raise ModelStoreError(f"The model at {path} lacks some of its trees or inputs")
    encoder_names = tuple(artifacts.get("encoder_names", ()))
    return TrendModel(
        artifacts["model_name"],
        preprocessor,
        trees.require_sound(),
        styles,
        encoder_names,
    )


def _restore_styles(artifacts: Mapping, path: str) -> ThumbnailStyles:
    _require_artifacts(artifacts, _STYLE_ARTIFACTS, path)
    if any(
        len(vector) != len(artifacts["pca_mean"])
        for vector in artifacts["pca_axes"] + artifacts["centres"]
    ):
        raise ModelStoreError(
            f"The thumbnail map and the centres at {path} differ in width"
        )
    return ThumbnailStyles(
        Projection(artifacts["pca_mean"], artifacts["pca_axes"]),
        Clusters(artifacts["centres"]),
    )


def _restore_preprocessor(
    artifacts: Mapping, styles: ThumbnailStyles | None, path: str
) -> Preprocessor:
    vocabularies = artifacts.get("vocabularies") or (
        [asdict(styles.vocabulary)] if styles else []
    )
    preprocessor = Preprocessor.from_dict(
        {
            "scaling": {"features": artifacts["features"]},
            "vocabularies": vocabularies,
            "title_projection": artifacts.get("title_projection"),
            "selected": artifacts.get("input_names"),
        }
    )
    if missing := sorted(
        set(preprocessor.input_names).difference(preprocessor.available_names)
    ):
        raise ModelStoreError(
            f"The model at {path} lacks the preparation of input {missing[0]}"
        )
    return preprocessor


def _require_artifacts(artifacts: Mapping, names: tuple[str, ...], path: str) -> None:
    if missing := [name for name in names if artifacts.get(name) in (None, [])]:
        raise ModelStoreError(f"The model at {path} lacks {', '.join(missing)}")


def _count_non_null_values(piece: object) -> int:
    """Recursively count the non-null values in an artifact."""
    if isinstance(piece, Mapping):
        piece = list(piece.values())
    return (
        sum(map(_count_non_null_values, piece))
        if isinstance(piece, list | tuple)
        else int(piece is not None)
    )
