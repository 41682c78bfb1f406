"""Slow, row-by-row reference implementations of the library's computations."""

from __future__ import annotations

import hashlib
import math
import struct
import zlib
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction
from functools import cache
from itertools import groupby, pairwise

import numpy as np

from tests.building import predict_png_byte, read_table_records


def compute_rank_changes(rows: list[tuple]) -> list[dict]:
    """Compute rank changes from ``(seq, video_id, rank, timestamp)`` rows."""
    sorted_samples = sorted(
        (video_id, timestamp, seq, rank)
        for seq, video_id, rank, timestamp in rows
        if None not in (video_id, rank, timestamp)
    )
    run_starts = [
        next(run)
        for _, run in groupby(sorted_samples, key=lambda sample: (sample[0], sample[3]))
    ]
    return [
        {
            "seq": seq,
            "video_id": video_id,
            "change_timestamp": timestamp,
            "new_position": rank,
            "previous_position": prev_rank,
            "previous_timestamp": prev_timestamp,
            "hours_since_last_change": round(
                Fraction(
                    (timestamp - prev_timestamp) // timestamp.resolution, 36_000_000
                )
            )
            / 100,
        }
        for (prev_video_id, prev_timestamp, _, prev_rank), (
            video_id,
            timestamp,
            seq,
            rank,
        ) in pairwise(run_starts)
        if video_id == prev_video_id
    ]


@cache
def pixels(content: bytes | None) -> np.ndarray | None:
    """Decode a well-formed PNG to RGB pixels. Return None if the PNG signature or IEND trailer is missing."""
    if not (
        content
        and content.startswith(b"\x89PNG")
        and content.endswith(b"IEND\xaeB`\x82")
    ):
        return None
    chunks, remaining = {}, content[8:]
    while remaining:
        length, type_code = struct.unpack(">I4s", remaining[:8])
        chunks[type_code], remaining = (
            chunks.get(type_code, b"") + remaining[8 : 8 + length],
            remaining[12 + length :],
        )
    width, height, _, colour_type = struct.unpack(">IIBB", chunks[b"IHDR"][:10])
    channels = {0: 1, 2: 3, 3: 1, 6: 4}[colour_type]
    data = iter(zlib.decompress(chunks[b"IDAT"]))
    scanlines = [[0] * (channels + width * channels)]
    for _ in range(height):
        type_code, scanline = next(data), [0] * channels
        for x in range(width * channels):
            scanline.append(
                (
                    next(data)
                    + predict_png_byte(
                        type_code,
                        scanline[x],
                        scanlines[-1][x + channels],
                        scanlines[-1][x],
                    )
                )
                % 256
            )
        scanlines.append(scanline)
    samples = np.array(scanlines, np.uint8)[1:, channels:].reshape(
        height, width, channels
    )
    if colour_type == 3:
        return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[samples[..., 0]]
    return samples[..., [0, 0, 0] if colour_type == 0 else [0, 1, 2]]


def load_thumbnails(data_dir: str) -> dict[str, np.ndarray | None]:
    """Return the decoded pixels of each stored ``*.jpg`` file, keyed by file name."""
    files = read_table_records(data_dir, "thumbnail_files")
    return {
        file["file_name"]: pixels(file["content"])
        for file in files
        if file["file_name"].endswith(".jpg")
    }


def image_vector(picture: np.ndarray) -> list[float]:
    height, width, _ = picture.shape
    cells = [[] for _ in range(16)]
    for y, x in np.ndindex(height, width):
        cells[4 * (4 * y // height) + 4 * x // width].append(picture[y, x])
    return [
        float(mean) / 255
        for cell in cells
        for mean in (np.mean(cell, axis=0) if cell else [0, 0, 0])
    ]


def clean_title(title: str | None) -> str:
    cleaned = ""
    for is_space, characters in groupby((title or "").lower(), key=str.isspace):
        token = "".join(characters)
        url_offsets = [
            token.find(prefix, 0, len(token) - 1) for prefix in ("http", "www")
        ]
        token = token[
            : min((offset for offset in url_offsets if offset >= 0), default=len(token))
        ]
        cleaned += "".join(
            char for char in token if char.isascii() and (is_space or char.isalnum())
        )
    return " ".join(cleaned.split())


def title_vector(title: str | None) -> list[float]:
    digests = [
        list(hashlib.sha256(word.encode()).digest())
        for word in clean_title(title).split()[:512]
    ]
    return (np.mean(digests or [[0] * 32], axis=0) / 255).tolist()


def assign_style(vector: list[float], model: dict) -> dict:
    distances = [math.dist(vector, centroid) ** 2 for centroid in model["centres"]]
    pca1, pca2 = np.array(model["pca_axes"]) @ (np.array(vector) - model["pca_mean"])
    cluster = distances.index(min(distances))
    return {
        "thumbnail_cluster": cluster,
        "squared_distance": distances[cluster],
        "pca1": pca1,
        "pca2": pca2,
    }


def request_error(request: dict) -> str | None:
    counters = [
        request[name]
        for name in ("subscriber_count", "channel_view_count", "channel_video_count")
    ]
    if not request["title"]:
        return "missing_title"
    if request["image"] is None:
        return "missing_image"
    if None in counters:
        return "missing_counter"
    if min(counters) < 0:
        return "negative_counter"
    return "unreadable_image" if pixels(request["image"]) is None else None


def build_request_features(request: dict, model: dict) -> dict:
    style = assign_style(image_vector(pixels(request["image"])), model)
    del style["squared_distance"]
    raw_features = {
        **style,
        **{
            f"title_emb_{index}": value
            for index, value in enumerate(title_vector(request["title"]))
        },
        "channel_subscriber_count": request["subscriber_count"],
        "channel_total_view_count": request["channel_view_count"],
        "channel_total_video_count": request["channel_video_count"],
    }
    raw_features = {
        name: value for name, value in raw_features.items() if value is not None
    }
    scaled_features = [
        (
            raw_features.get(entry["feature"], entry["default_value"] or 0)
            - entry["mean"]
        )
        / entry["deviation"]
        for entry in model["features"]
    ]
    cluster_one_hot = [
        float(style["thumbnail_cluster"] == cluster) for cluster in range(1, 10)
    ]
    return {
        "request_id": request["request_id"],
        **style,
        "features": scaled_features + cluster_one_hot,
    }


def compute_log_odds(features: list[float], model: dict) -> float:
    nodes = {(node["tree"], node["node"]): node for node in model["nodes"]}

    def get_leaf_value(node: dict) -> float:
        if node["leaf"] is not None:
            return node["leaf"]
        return get_leaf_value(
            nodes[
                node["tree"],
                node[
                    "below" if features[node["slot"]] < node["threshold"] else "above"
                ],
            ]
        )

    return sum(get_leaf_value(node) for node in model["nodes"] if node["node"] == 0)


def score_request(request: dict, model: dict) -> tuple[float, str]:
    probability = 1 / (
        1
        + math.exp(
            -compute_log_odds(build_request_features(request, model)["features"], model)
        )
    )
    return probability, (
        "high" if probability > 0.65 else "medium" if probability > 0.4 else "low"
    )


def build_responses(requests: list[dict], model: dict) -> list[dict]:
    def build_response(request: dict) -> dict:
        error = request_error(request)
        probability = None
        percent = None
        band = None
        if error is None:
            probability, band = score_request(request, model)
            percent = f"{Decimal(100 * probability).quantize(Decimal('0.01'), ROUND_HALF_EVEN)}%"
        request_fields = {
            name: request[name] for name in ("request_id", "title", "filename")
        }
        return {
            **request_fields,
            "error": error,
            "probability_of_trending": probability,
            "confidence_score": percent,
            "band": band,
        }

    return [
        build_response(request)
        for request in {request["request_id"]: request for request in requests}.values()
    ]


def roc_auc(predictions: list[dict]) -> float:
    positives, negatives = (
        [row["probability"] for row in predictions if row["label"] == label]
        for label in (1, 0)
    )
    return float(
        np.mean([(p > n) + (p == n) / 2 for p in positives for n in negatives])
    )


def compute_principal_components(
    fit_data: np.ndarray, transform_data: np.ndarray, count: int
) -> np.ndarray:
    mean = fit_data.mean(axis=0)
    axes = np.linalg.svd(fit_data - mean, full_matrices=False)[2][:count]
    return (transform_data - mean) @ np.array(
        [axis * np.sign(max(axis, key=abs)) for axis in axes]
    ).T


def predict_logistic_probabilities(
    train: np.ndarray, labels: np.ndarray, test: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression and return the predicted probabilities for ``test``.

    Uses Newton's method on the class-balanced log loss plus an L2 penalty of half the squared coefficients.
    """
    train, test = (
        np.column_stack([np.ones(len(split)), split]) for split in (train, test)
    )
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([0.0] + [1.0] * (train.shape[1] - 1))
    beta = np.zeros(train.shape[1])
    for _ in range(100):
        probabilities = 1 / (1 + np.exp(-train @ beta))
        hessian = (
            train.T * weights * probabilities * (1 - probabilities)
        ) @ train + penalty
        beta -= 0.5 * np.linalg.solve(
            hessian, train.T @ (weights * (probabilities - labels)) + penalty @ beta
        )
    return 1 / (1 + np.exp(-test @ beta))
