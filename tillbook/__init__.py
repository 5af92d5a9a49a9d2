"""A retail data warehouse on Spark that builds trusted facts, marts and dashboard measures from raw POS feeds."""

from tillbook.config import Layers, Parameters, Sources
from tillbook.session import build_session
from tillbook.warehouse import Warehouse

__all__ = ["Layers", "Parameters", "Sources", "Warehouse", "build_session"]
