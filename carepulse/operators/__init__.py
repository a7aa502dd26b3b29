"""DataFrame operators of the visit model (cleaning, quality, capacity, analyses, KPIs, views)."""
