"""Sources and sinks: ledger table readers and report writers."""

from leasebook.sources.ledger import Ledger, payment_totals, read_table, unique_payments

__all__ = ["Ledger", "payment_totals", "read_table", "unique_payments"]
