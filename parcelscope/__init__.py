"""Marketplace delivery and customer satisfaction analytics, built on PySpark."""

from parcelscope.rules import OBSERVATION_PERIOD, Period
from parcelscope.session import build_session
from parcelscope.sources.marketplace import Marketplace

__all__ = ["OBSERVATION_PERIOD", "Marketplace", "Period", "build_session"]
