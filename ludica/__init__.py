"""Distributed analytics for product catalogs built from crawled feeds.

The package turns a video-game catalog, as a crawler receives it, into clean
tables, indicators, statistical tests, rating models and a small relational
warehouse. Every step is a DataFrame function; the composed jobs live in
``ludica.plans``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
