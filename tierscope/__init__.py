"""tierscope: customer-value analytics for a marketplace, built on Spark.

The library turns three order extracts (accounts, orders, payments) into one
fact table with a row per distinct payment, derives each person's purchase
count and spend, groups persons into value tiers with K-Means, and answers the
dashboard's questions (KPIs, loyalty, tiers, regional sales) as DataFrame
functions.  Every function takes and returns DataFrames, so the whole chain is
one lazy plan that Catalyst optimises and Spark distributes.
"""

__version__ = "0.1.0"
