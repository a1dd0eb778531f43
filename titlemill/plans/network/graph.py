"""The title graph: nodes are job titles other than ``no data``, and edges point to their related titles."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from titlemill.functions.text import NO_DATA
from titlemill.operators.ids import with_unique_ids
from titlemill.sources.datasets import PAIR
from titlemill.storage.workspace import materialise


def filter_valid_titles(job_titles: DataFrame) -> DataFrame:
    """Filter out the ``no data`` placeholder title."""
    return job_titles.filter(f"job_title != '{NO_DATA}'")


def get_title_edges(related_titles: DataFrame) -> DataFrame:
    """Return (``job_title``, ``related_title``) edges, excluding self-loops. Duplicates are kept."""
    return related_titles.filter("job_title != related_title").select(*PAIR)


@dataclass(frozen=True)
class TitleGraph:
    """The title graph with integer node IDs, which are much cheaper to shuffle repeatedly than strings.

    ``nodes`` has ``job_title``, ``pdl_count`` and ``node``; ``links`` has distinct rows of
    ``source`` and ``target``. Node IDs follow title order, so they can replace titles as tie-breakers.
    """

    nodes: DataFrame
    links: DataFrame

    @classmethod
    def of(cls, job_titles: DataFrame, related_titles: DataFrame) -> Self:
        """Assign node IDs to the titles and materialise the nodes and edges in the shared workspace."""
        nodes = materialise(
            with_unique_ids(
                filter_valid_titles(job_titles).orderBy("job_title"), column="node"
            )
        )
        node_ids = nodes.select("job_title", "node")
        edges = (
            get_title_edges(related_titles)
            .join(node_ids.toDF("job_title", "source"), "job_title")
            .join(node_ids.toDF("related_title", "target"), "related_title")
        )
        return cls(nodes, materialise(edges.select("source", "target").distinct()))

    def with_title(self, df: DataFrame, node_col: str, title_col: str) -> DataFrame:
        """Add ``title_col`` with the title of the node ID in ``node_col``, or null if the ID is null."""
        return df.join(
            self.nodes.select("node", "job_title").toDF(node_col, title_col),
            node_col,
            "left",
        )
