"""Readers and writers: data-folder tables, frames, the topic, the trade log,
the keyed trade table and the rollup store."""

from tradeflow.sources.frames import read_frames
from tradeflow.sources.keyed_table import (
    create_trade_table,
    init_keyed_table,
    merge_into_keyed_table,
    read_keyed_table,
)
from tradeflow.sources.raw import scan_trades
from tradeflow.sources.rollup_store import replace_hours, scan_rollup, write_rollup
from tradeflow.sources.tables import read_table, stream_table
from tradeflow.sources.topic import publish, read_topic, read_topic_folder
from tradeflow.sources.trade_store import append_trades, read_trades, write_trades

__all__ = [
    "append_trades",
    "create_trade_table",
    "init_keyed_table",
    "merge_into_keyed_table",
    "publish",
    "read_frames",
    "read_keyed_table",
    "read_table",
    "read_topic",
    "read_topic_folder",
    "read_trades",
    "replace_hours",
    "scan_rollup",
    "scan_trades",
    "stream_table",
    "write_rollup",
    "write_trades",
]
