"""Schemas of the tables shared between jobs, as mappings from column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from trendspark.errors import MissingColumnError

Schema = Mapping[str, str]

TABLES: Mapping[str, Schema] = {
    "videos": {
        "video_id": "string",
        "title": "string",
        "channel_id": "string",
        "category_id": "string",
        "published_at": "timestamp",
        "thumbnail_maxres": "string",
    },
    "video_stats": {
        "seq": "bigint",
        "video_id": "string",
        "current_position": "int",
        "updated_at": "timestamp",
    },
    "channels": {
        "channel_id": "string",
        "title": "string",
        "published_at": "string",
        "country": "string",
    },
    "channel_statistics_log": {
        "seq": "bigint",
        "channel_id": "string",
        "view_count": "bigint",
        "subscriber_count": "bigint",
        "video_count": "bigint",
        "logged_at": "timestamp",
    },
    "thumbnail_files": {"file_name": "string", "content": "binary"},
    "thumbnail_responses": {
        "url": "string",
        "status_code": "int",
        "elapsed_ms": "int",
        "content": "binary",
    },
    "title_vectors": {"video_id": "string", "title_emb": "array<float>"},
    "image_vectors": {"video_id": "string", "image_emb": "array<float>"},
    "scoring_requests": {
        "request_id": "bigint",
        "sent_at": "timestamp",
        "title": "string",
        "filename": "string",
        "image": "binary",
        "subscriber_count": "bigint",
        "channel_view_count": "bigint",
        "channel_video_count": "bigint",
    },
    "importance_reports": {"file_name": "string", "content": "string"},
    "prediction_log": {
        "video_id": "string",
        "model_name": "string",
        "probability": "double",
    },
}

# Tables in each of the two source databases, and tables with one row per video.
CHART_TABLES = ("videos", "video_stats")
CHANNEL_TABLES = ("channels", "channel_statistics_log")
VIDEO_TABLES = ("image_vectors", "title_vectors", "videos")

CHANGE_LOG_SCHEMA: Schema = {
    "seq": "bigint",
    "video_id": "string",
    "title": "string",
    "change_timestamp": "timestamp",
    "new_position": "int",
    "previous_position": "int",
    "previous_timestamp": "timestamp",
    "hours_since_last_change": "double",
}

CHANNEL_COUNTERS = (
    "channel_total_view_count",
    "channel_subscriber_count",
    "channel_total_video_count",
)

# Columns that training can use from a labelled CSV dataset. Other tools write integer columns with nulls as floats.
LABELLED_CSV_SCHEMA: Schema = {
    "video_id": "string",
    "stats_seq": "decimal(19,0)",
    **dict.fromkeys(
        ("did_it_reach_the_top10", "start_position", "end_position"), "double"
    ),
    **dict.fromkeys(
        (*CHANNEL_COUNTERS, "total_hours", "total_rise_steps", "total_fall_steps"),
        "double",
    ),
    **dict.fromkeys(("thumbnail_cluster", "pca1", "pca2"), "double"),
    "title_emb": "array<float>",
    "image_emb": "array<float>",
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def require_columns(
    present: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise :class:`MissingColumnError`, naming ``source``, if any required column is missing."""
    missing = sorted(set(required).difference(present))
    if missing:
        raise MissingColumnError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )
