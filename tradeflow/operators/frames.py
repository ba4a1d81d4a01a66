"""Feed-frame operators: keep frames with a payload and unpack their entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.json import data_array_of, data_entry_count_of, has_data_key_of, parse_frame


def payload_frames(frames: DataFrame, value: str = "value") -> DataFrame:
    """Frames that are JSON objects with a top-level ``data`` key, whatever its value."""
    return frames.filter(has_data_key_of(parse_frame(F.col(value))))


def explode_entries(frames: DataFrame, id_col: str = "frame_id", value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of each frame's ``data`` array: ``frame_id, pos, value``.

    ``pos`` is the 0-based position in the array and ``value`` the element as
    JSON text.  Frames without a ``data`` array, or with an empty one, give no
    row.  This is a narrow transformation: no shuffle.
    """
    ids = [F.col(id_col), *[F.col(c) for c in keep]]
    parsed = frames.select(*ids, parse_frame(F.col(value)).alias("_frame"))
    exploded = parsed.select(*ids, F.posexplode(data_array_of(F.col("_frame"))).alias("pos", "_entry"))
    return exploded.select(*ids, F.col("pos").cast("int").alias("pos"), F.to_json(F.col("_entry")).alias("value"))


def frame_entry_counts(frames: DataFrame, id_col: str = "frame_id", value: str = "value") -> DataFrame:
    """Per frame with a ``data`` key: ``frame_id, num_entries`` (0 when ``data`` is not an array)."""
    # The count is emitted through a generator rather than filtered on, so
    # the optimizer cannot push a filter (and a second parse) below the parse.
    parsed = frames.select(F.col(id_col), parse_frame(F.col(value)).alias("_frame"))
    one = F.when(has_data_key_of(F.col("_frame")), F.array(data_entry_count_of(F.col("_frame"))))
    return parsed.select(F.col(id_col), F.explode(one).alias("num_entries"))
