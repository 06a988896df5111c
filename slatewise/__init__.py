"""Spark analytics for daily salary-cap basketball contests.

The package turns landed contest, salary, projection and box-score feeds into
typed tables, scores and profiles players, projects their points from earlier
games only, measures projection accuracy, selects the best lineups of every
slate and backtests them against the scores that won money.

Every operator is a function from DataFrames to a DataFrame that covers all
dates, slates and models in one plan.

Layout:

* ``functions``  -- Column builders (scoring, time zones, names, codes).
* ``sources``    -- readers of landed feeds and parsers of raw payloads.
* ``sinks``      -- dated and summary table writers.
* ``operators``  -- the DataFrame transforms.
* ``plans``      -- named jobs over a folder of feed tables.
* ``streaming``  -- incremental refreshes with Structured Streaming.
"""

__version__ = "0.1.0"
