"""Column-level helpers: parsing, rounding and market-time predicates."""
