"""DataFrame -> DataFrame operators, grouped by layer and concern."""
