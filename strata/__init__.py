"""strata: land paginated JSON feeds, type them, and publish referentially
consistent subsets, as Spark jobs."""

__version__ = "0.1.0"
