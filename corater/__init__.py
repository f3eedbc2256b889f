"""corater - item-based collaborative filtering on Spark DataFrames.

Reads user-item ratings (a typed feed, raw rating files or stored snapshots),
builds current preferences and the item co-occurrence matrix, scores items
with a distributed sparse matrix product and ranks each user's top items.  It
also cleans and counts review text.  Every job is a lazy DataFrame plan made of
Spark's built-in operators.
"""

__version__ = "0.1.0"
