"""Create and open the target tables for ingestion."""

from replaylake.schemas import DECLARED_TABLES, EventTable
from replaylake.sources.warehouse import Table, Warehouse


def open_event_table(warehouse: Warehouse, declared: EventTable) -> Table:
    """Open or create an event table, partitioned by date with files sorted by key."""
    return warehouse.create(
        declared.name,
        declared.stored_schema,
        partition_by=["ds"],
        sort_by=declared.key,
        quarantine=bool(declared.parsed),
    )


def create_declared_tables(warehouse: Warehouse) -> None:
    """Create each of the nine declared tables if it does not exist."""
    for declared in DECLARED_TABLES:
        open_event_table(warehouse, declared)
