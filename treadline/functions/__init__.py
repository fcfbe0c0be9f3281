"""Column expressions for money, dates, identifiers, text, statistics and strict parsing, without Python UDFs."""
