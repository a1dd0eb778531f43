"""Run one corpus query by name: ``python -m titlemill.llm NAME DATA_DIR``."""

from titlemill.llm import queries
from titlemill.queries import main, discover_queries

if __name__ == "__main__":
    main(queries=discover_queries(queries), program="titlemill.llm")
