"""Star schema storage: table definitions, atomic writes, views and the audit log."""

from quayside.warehouse.tables import Table, TableSpec, Warehouse

__all__ = ["Table", "TableSpec", "Warehouse"]
