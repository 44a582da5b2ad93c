"""DataFrame-in, DataFrame-out operators: reports, rules, checks and desk operations."""
