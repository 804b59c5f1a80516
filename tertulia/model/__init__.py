"""Schema definitions: source tables and feeds, the star schema, and the mapping between them."""
