"""Intermediate tables of multi-pass operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.plans.workspace import run_folder
from countwise.sources.sinks import stage

#: Up to so many ids, about 16 MB, are sent to the scan of the texts.
IDS_SENT = 1_000_000


def staged(df: DataFrame, step: str) -> DataFrame:
    """Write ``df`` once into a fresh shared folder and read it back.

    The rows are then fixed: a lost executor rereads them, and values that
    depend on task placement, such as generated ids, cannot change.
    """
    return stage(df, run_folder(df.sparkSession, f"llm-{step}"))


def sent_if_few(ids: DataFrame) -> DataFrame:
    """``ids``, marked to be sent to every task if they are few, so that the texts they pick need no exchange."""
    return F.broadcast(ids) if ids.count() <= IDS_SENT else ids
