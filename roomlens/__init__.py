"""roomlens: short-term-rental analytics as Spark DataFrame jobs.

Listings, their daily calendars, guest reviews, a listing-to-neighbourhood map
and neighbourhood shapes go in; market figures, host and guest leaderboards,
TF-IDF keywords, polygon assignments and alternative-listing recommendations
come out.  Every job is a plain ``DataFrame -> DataFrame`` composition of
built-in Spark expressions, so Catalyst plans it and whole-stage codegen runs it.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
