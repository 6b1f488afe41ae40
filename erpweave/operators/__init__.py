"""Generic relational operators: schema conforming, survivor rules, stacking, comparing,
keyed merges, sessionization and connected components."""
