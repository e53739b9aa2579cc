"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from brisa.llm.common import stored
from brisa.operators import components


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for every node of an edge ``a``, ``b``."""
    return components.connected_components(edges, lambda links: stored(links, "links"))
