"""Batch and streaming analytics for multi-sport competition results on Spark.

The library reads athlete rosters, medal awards, Paralympic records and result
sheets, yearly country populations and document collections; cleans and
reconciles them; builds one medalist table per competition; and derives
leaderboards, medal tallies, distributions and data-quality audits from it.

Every function takes and returns Spark DataFrames (or a SparkSession and a
folder), so plans stay lazy and Catalyst decides the physical strategy.
"""

__version__ = "0.1.0"
