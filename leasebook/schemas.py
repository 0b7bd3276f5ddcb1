"""Fixed schemas of the ledger tables.

Schemas are declared, never inferred: money is ``decimal(14,2)``, readings and rates
``decimal(12,2)``, instants are UTC timestamps and business dates are ``date``.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType, IntegerType, StringType,
                               StructField, StructType, TimestampType)

MONEY = DecimalType(14, 2)
READING = DecimalType(12, 2)
RATE = DecimalType(12, 2)
TOTAL = DecimalType(18, 2)
QUANTITY = DecimalType(14, 3)
PERCENT = DecimalType(5, 2)
AREA = DecimalType(8, 2)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, TS, I, B = StringType(), DateType(), TimestampType(), IntegerType(), BooleanType()

SCHEMAS: dict[str, StructType] = {
    "properties": _struct(
        ("id", S), ("property_code", S), ("name", S), ("address", S), ("total_floors", I),
        ("electric_rate", RATE), ("water_rate", RATE), ("default_service_fee", MONEY),
        ("billing_close_day", I), ("payment_due_day", I), ("created_at", TS)),
    "sales_agents": _struct(
        ("id", S), ("full_name", S), ("phone", S), ("status", S),
        ("default_commission_rate", PERCENT), ("created_at", TS)),
    "billing_periods": _struct(
        ("id", S), ("property_id", S), ("period", S), ("status", S), ("due_date", D),
        ("closed_at", TS), ("created_at", TS)),
    "rooms": _struct(
        ("id", S), ("property_id", S), ("room_number", S), ("floor", I), ("area", AREA),
        ("base_rent", MONEY), ("status", S), ("created_at", TS)),
    "tenants": _struct(
        ("id", S), ("property_id", S), ("full_name", S), ("phone", S), ("nationality", S),
        ("identity_type", S), ("identity_number", S), ("date_of_birth", D), ("created_at", TS)),
    "leases": _struct(
        ("id", S), ("property_id", S), ("room_id", S), ("representative_tenant_id", S),
        ("sales_agent_id", S), ("start_date", D), ("end_date", D), ("ended_at", D),
        ("monthly_rent", MONEY), ("service_water_fee", MONEY),
        ("initial_electricity_reading", READING), ("deposit_amount", MONEY),
        ("deposit_refunded", MONEY), ("deposit_status", S), ("status", S),
        ("payment_due_day", I), ("created_at", TS)),
    "lease_tenants": _struct(
        ("lease_id", S), ("tenant_id", S), ("property_id", S), ("is_representative", B),
        ("move_in_date", D), ("move_out_date", D)),
    "tenant_visas": _struct(
        ("id", S), ("tenant_id", S), ("property_id", S), ("visa_number", S), ("visa_type", S),
        ("issued_date", D), ("expiry_date", D), ("status", S), ("created_at", TS)),
    "monthly_room_records": _struct(
        ("id", S), ("property_id", S), ("billing_period_id", S), ("room_id", S), ("lease_id", S),
        ("tenant_id", S), ("period_start", D), ("period_end", D), ("due_date", D),
        ("cycle_number", I), ("rent", MONEY), ("electric_start", READING),
        ("electric_end", READING), ("electric_rate", RATE), ("electric_start_confirmed", B),
        ("electric_end_entered", B), ("water_start", READING), ("water_end", READING),
        ("water_rate", RATE), ("water_end_entered", B), ("service_fee", MONEY),
        ("other_fee", MONEY), ("discount", MONEY), ("previous_debt", MONEY),
        ("created_at", TS), ("updated_at", TS)),
    "invoices": _struct(
        ("id", S), ("record_id", S), ("property_id", S), ("invoice_number", S),
        ("invoice_type", S), ("parent_invoice_id", S), ("coverage_start", D),
        ("coverage_end", D), ("issued_at", TS), ("due_date", D), ("total_amount", MONEY),
        ("paid_amount", MONEY), ("status", S), ("locked_at", TS), ("created_at", TS)),
    "payments": _struct(
        ("id", S), ("invoice_id", S), ("batch_id", S), ("amount", MONEY), ("paid_at", TS),
        ("method", S), ("reference", S), ("idempotency_key", S), ("created_at", TS)),
    "payables": _struct(
        ("id", S), ("payable_type", S), ("property_id", S), ("lease_id", S), ("amount", MONEY),
        ("paid_amount", MONEY), ("status", S), ("created_at", TS), ("sales_agent_id", S),
        ("monthly_rent_snapshot", MONEY), ("commission_months", I), ("commission_rate_snapshot", PERCENT),
        ("commission_base_amount", MONEY), ("payment_batch_id", S)),
    "payment_batches": _struct(
        ("id", S), ("invoice_id", S), ("cash_amount", MONEY), ("transfer_amount", MONEY),
        ("paid_at", TS), ("idempotency_key", S), ("reference", S), ("notes", S),
        ("created_at", TS)),
    "ledger_requests": _struct(
        ("id", S), ("request_type", S), ("property_id", S), ("room_id", S), ("period", S), ("created_at", TS),
        ("invoice_type", S), ("item_types", ArrayType(S)), ("due_date", D), ("coverage_start", D), ("coverage_end", D),
        ("electric_end", READING), ("water_end", READING), ("other_fee", MONEY), ("discount", MONEY),
        ("commission_id", S), ("action", S), ("amount", MONEY), ("method", S), ("reason", S)),
    "document_attachments": _struct(
        ("id", S), ("entity_type", S), ("entity_id", S), ("document_type", S), ("file_path", S), ("sort_order", I),
        ("created_at", TS)),
}

# Allowed values of the enumerated columns (the ledger's CHECK constraints).
ENUMS: dict[tuple[str, str], tuple[str, ...]] = {
    ("rooms", "status"): ("vacant", "occupied", "maintenance", "reserved"),
    ("leases", "status"): ("draft", "active", "expired", "terminated"),
    ("leases", "deposit_status"): ("held", "refundable", "refunded", "forfeited"),
    ("tenant_visas", "status"): ("active", "renewed", "expired", "cancelled"),
    ("billing_periods", "status"): ("open", "locked"),
    ("invoices", "status"): ("draft", "unpaid", "partial", "paid", "overdue", "cancelled"),
    ("invoices", "invoice_type"): ("combined", "rent_advance", "utility", "final_settlement",
                                   "adjustment"),
    ("payments", "method"): ("cash", "transfer", "other"),
    ("sales_agents", "status"): ("active", "inactive"),
}
