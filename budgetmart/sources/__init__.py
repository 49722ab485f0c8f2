"""Sources: the landing tables, budget CSV folders, expense database files and rate payloads."""
