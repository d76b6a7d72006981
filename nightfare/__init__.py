"""Dynamic room pricing and revenue analytics for hotel portfolios, on Apache Spark."""

from nightfare.config import RunConfig
from nightfare.session import build_session
from nightfare.sources.catalog import Sources, open_sources

__all__ = ["RunConfig", "Sources", "build_session", "open_sources"]
