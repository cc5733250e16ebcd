"""A bronze, silver and gold warehouse for an online marketplace, built on PySpark."""

from feiralake.session import build_session
from feiralake.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
