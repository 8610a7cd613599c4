"""Saving and loading fitted pipelines.

A saved pipeline holds the derived-input stage, the fitted encoders and the trees, so
the folder alone scores cleaned rows.  Models live in a shared folder (on a cluster,
under ``spark.checkpoint.dir``) so every executor and later job can read them.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from cardsentry.session import path_exists

MARKER = "metadata"


def model_exists(spark: SparkSession, path: str) -> bool:
    """True when something is saved at ``path`` (a damaged save counts as present)."""
    return path_exists(spark, path)


def save_model(model: PipelineModel, path: str) -> str:
    """Save a fitted pipeline; refuses to replace an existing one."""
    model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline; raises when the folder is missing or damaged."""
    try:
        return PipelineModel.load(path)
    except Exception as exc:
        raise RuntimeError(f"saved model at {path} cannot be read: {exc}") from exc


def load_or_train(spark: SparkSession, path: str, train: Callable[[], tuple[PipelineModel, dict]]
                  ) -> tuple[PipelineModel, str, dict]:
    """Load the model saved at ``path``; train and save one only when none exists.

    Returns the model, ``loaded`` or ``trained``, and what training reported.  A damaged
    model raises and is never overwritten.
    """
    if model_exists(spark, path):
        return load_model(path), "loaded", {}
    model, info = train()
    try:
        save_model(model, path)
    except Exception:
        # Another job saved the same model first; use the saved one.
        if model_exists(spark, os.path.join(path, MARKER)):
            return load_model(path), "loaded", {}
        raise
    return model, "trained", info
