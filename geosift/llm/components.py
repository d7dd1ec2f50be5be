"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geosift.llm import tables
from geosift.operators.groups import connected_components


def components(links: DataFrame) -> DataFrame:
    """`node` and `label`, the smallest node it is connected with, for all nodes with a link.

    Each round is written to the shared folder."""
    return connected_components(links, lambda edges: tables.stored(edges, "components"))
