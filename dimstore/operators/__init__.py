"""Generic warehouse operators: staging, variant choice, SCD2 history, keys, lookups, upserts, checks."""
