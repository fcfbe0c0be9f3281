"""Audits for constraints not enforced at load time: keys, referential integrity and order amounts."""
