"""Catalogue analytics on Spark.

Turns the raw responses and landed JSON documents of a media catalogue
(titles, episodes, characters, audience statistics) into typed,
quality-checked marts, and computes browse facets, rankings, per-title
report cards, episode breakdowns and content-based recommendations for the
whole catalogue at once, as DataFrame-to-DataFrame functions.
"""

__version__ = "0.1.0"
