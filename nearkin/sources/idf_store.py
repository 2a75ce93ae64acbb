"""Persistence for inverse document frequency (IDF) models."""

from __future__ import annotations

from pyspark.sql import SparkSession

from nearkin.operators.tfidf import IdfModel
from nearkin.sources.folders import Folder


def save_idf_model(model: IdfModel, path: str) -> None:
    """Save ``model`` as the new current version at ``path``."""
    with Folder(model.frequencies.sparkSession, path).next_version() as version:
        version.write_note("model.json", {"posts": model.posts})
        (version / "frequencies").write(model.frequencies)


def load_idf_model(spark: SparkSession, path: str) -> IdfModel:
    version = Folder(spark, path).current_version()
    return IdfModel(
        version.read_note("model.json")["posts"],
        (version / "frequencies").read("token string, df bigint"),
    )
