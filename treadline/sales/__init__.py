"""Sales analytics by product, location and price."""
