"""Table schemas, readers and validating ingest jobs."""

from tallyframe.sources.schemas import SCHEMAS
from tallyframe.sources.tables import read_table

__all__ = ["SCHEMAS", "read_table"]
