"""Column expressions: exact rounding, page-text parsers, run and snapshot helpers, dimension joins."""
