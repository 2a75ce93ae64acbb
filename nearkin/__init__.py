"""Batch and streaming Jaccard similarity search over text on Spark."""

from nearkin.session import build_session
from nearkin.settings import HashFamily, LshSetting

__all__ = ["HashFamily", "LshSetting", "build_session"]
