"""Ledger jobs, one module per area: leases, cycles, invoicing, allocation, commissions, reports, audits, ingest."""
