"""feedlens: Spark jobs for the data behind a content recommendation feed.

The package turns raw app events, an item change log and an author status log
into the tables a recommender and its A/B analysis need:

* the pool of items eligible for recommendation (``operators.items``),
* the normalised action table and its statistics (``operators.actions``),
* the daily A/B report per recommendation arm (``operators.report``),
* clean user-item events and ratings (``operators.interactions``),

plus profiling, audit, streaming and modelling jobs built on the same parts.
Every job is a lazy DataFrame plan; configuration arrives as DataFrames or
arguments, and nothing is collected to the driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
