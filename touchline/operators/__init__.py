"""DataFrame-to-DataFrame operators: flattening and typing, schedules and rest days, Gold and exploratory
aggregates, profiles, validation checks, insert-only loads and feed reconciliation."""
