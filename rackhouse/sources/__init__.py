"""Sources: landed reply tables and the payloads inside them."""
