"""Plans: the visit model bundle, the ordered analysis catalogue and report frames."""
