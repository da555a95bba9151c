"""Business jobs composed from the operators: entitlement, catalog views,
billing, settlement and bulk changes."""
