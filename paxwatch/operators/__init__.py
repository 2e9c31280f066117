"""DataFrame transformations from raw records to indicators, alerts and report tables."""
