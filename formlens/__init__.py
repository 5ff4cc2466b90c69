"""Classify survey responses on Spark: ingest, clean, encode, train, tune, score and monitor."""

from formlens.questionnaire import Questionnaire
from formlens.sources.catalog import Inputs

__all__ = ["Inputs", "Questionnaire"]
