"""Core DataFrame transformations: staging, valuation, exposure and checks."""
