"""DataFrame operators: trajectories, alerts, enrichment, changelogs, dimension, export, routes."""
