"""Gold: the star schema and the business aggregates built from Silver."""
